-- One row per event id of a table named candidates, which the including statement defines.
SELECT *, count(*) OVER (PARTITION BY event_id) AS copies
FROM candidates
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY
        source DESC, collected_at, city, display_name, latitude, longitude, observed_at,
        temperature_c, relative_humidity_pct, apparent_temperature_c, precipitation_mm, rain_mm,
        weather_code, cloud_cover_pct, surface_pressure_hpa, wind_speed_kmh, wind_direction_deg,
        observation_date
) = 1
