SELECT
    event_id, city, display_name, latitude, longitude, observed_at, collected_at,
    temperature_c, relative_humidity_pct, apparent_temperature_c, precipitation_mm, rain_mm,
    weather_code, cloud_cover_pct, surface_pressure_hpa, wind_speed_kmh, wind_direction_deg,
    observation_date
FROM $valid_messages
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY ingested_at, kafka_topic, kafka_partition, kafka_offset
) = 1
