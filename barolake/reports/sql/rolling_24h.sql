SELECT
    city,
    hour_start,
    count(*) OVER day AS hours_present,
    avg(avg_temperature_c) FILTER (isfinite(avg_temperature_c)) OVER day AS avg_temperature_24h,
    coalesce(
        sum(total_precipitation_mm) FILTER (isfinite(total_precipitation_mm)) OVER day, 0
    ) AS precipitation_24h,
    max(max_wind_speed_kmh) FILTER (isfinite(max_wind_speed_kmh)) OVER day AS max_wind_24h
FROM gold_hours
WINDOW day AS (
    PARTITION BY city ORDER BY epoch_us(hour_start)
    RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW
)
