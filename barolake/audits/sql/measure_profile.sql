WITH padded AS (
    SELECT *, true AS is_row FROM $silver_union
    UNION ALL BY NAME
    SELECT unnest(['live', 'history']) AS source, false AS is_row
)
SELECT
    source,
    measure,
    count(*) FILTER (is_row AND value IS NULL) AS null_values,
    count(*) FILTER (NOT isfinite(value)) AS non_finite_values,
    count(finite) AS finite_values,
    min(finite) AS min_value,
    max(finite) AS max_value,
    avg(finite) AS mean_value,
    stddev_pop(finite) AS stddev_value
FROM (
    SELECT *, if(isfinite(value), value, NULL) AS finite
    FROM padded UNPIVOT INCLUDE NULLS (value FOR measure IN (
        temperature_c, relative_humidity_pct, apparent_temperature_c, precipitation_mm, rain_mm,
        weather_code, cloud_cover_pct, surface_pressure_hpa, wind_speed_kmh, wind_direction_deg
    ))
)
GROUP BY ALL
