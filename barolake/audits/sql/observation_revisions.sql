SELECT
    event_id,
    first(city ORDER BY arrival) AS city,
    first(observed_at ORDER BY arrival) AS observed_at,
    count(*) AS messages,
    count(DISTINCT [
        temperature_c, relative_humidity_pct, apparent_temperature_c, precipitation_mm, rain_mm,
        weather_code, cloud_cover_pct, surface_pressure_hpa, wind_speed_kmh, wind_direction_deg
    ]) AS versions,
    first(temperature_c ORDER BY arrival) AS first_temperature_c,
    last(temperature_c ORDER BY arrival) AS last_temperature_c
FROM (
    SELECT *, (ingested_at, kafka_topic, kafka_partition, kafka_offset) AS arrival
    FROM $valid_messages
)
GROUP BY event_id
HAVING versions >= 2
