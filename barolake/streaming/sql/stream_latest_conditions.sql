WITH bronze_messages AS (SELECT *, kafka_timestamp AS ingested_at FROM $landed_messages)
SELECT
    city, event_id, display_name, observed_at,
    temperature_c, relative_humidity_pct, apparent_temperature_c, precipitation_mm, rain_mm,
    weather_code, cloud_cover_pct, surface_pressure_hpa, wind_speed_kmh, wind_direction_deg
FROM $valid_messages
QUALIFY row_number() OVER (
    PARTITION BY city
    ORDER BY observed_at DESC, kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC
) = 1
