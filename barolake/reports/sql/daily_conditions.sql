WITH readings AS (
    SELECT
        * REPLACE (observed_at::DATE AS observation_date),
        count(*) OVER (PARTITION BY city, observed_at::DATE, weather_code) AS code_rows
    FROM $placeable_silver
)
SELECT
    city,
    observation_date,
    count(*) AS observations,
    first(weather_code ORDER BY code_rows DESC, weather_code DESC)
        FILTER (isfinite(weather_code)) AS main_weather_code,
    min(apparent_temperature_c)
        FILTER (isfinite(apparent_temperature_c)) AS min_apparent_temperature_c,
    max(apparent_temperature_c)
        FILTER (isfinite(apparent_temperature_c)) AS max_apparent_temperature_c,
    coalesce(sum(rain_mm) FILTER (isfinite(rain_mm)), 0) AS total_rain_mm,
    avg(cloud_cover_pct) FILTER (isfinite(cloud_cover_pct)) AS avg_cloud_cover_pct,
    avg(surface_pressure_hpa) FILTER (isfinite(surface_pressure_hpa)) AS avg_surface_pressure_hpa
FROM readings
GROUP BY ALL
