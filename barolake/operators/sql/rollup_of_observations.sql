-- The Gold figures of a table named observations, which the including statement defines.
SELECT
    city,
    max(display_name) AS display_name,
    date_trunc('hour', observed_at) AS hour_start,
    avg(temperature_c) AS avg_temperature_c,
    min(temperature_c) AS min_temperature_c,
    max(temperature_c) AS max_temperature_c,
    avg(relative_humidity_pct) AS avg_humidity_pct,
    coalesce(sum(precipitation_mm), 0) AS total_precipitation_mm,
    avg(wind_speed_kmh) AS avg_wind_speed_kmh,
    max(wind_speed_kmh) AS max_wind_speed_kmh,
    count(*) AS records_count
FROM observations
GROUP BY ALL
