WITH fields AS (
    SELECT
        ingested_at,
        field.key AS field_name,
        CASE
            WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type)
        END AS json_type
    FROM (SELECT *, row_number() OVER () AS message FROM $bronze_objects),
        json_each(payload) AS field
    QUALIFY row_number() OVER (PARTITION BY message, field.key ORDER BY field.id DESC) = 1
)
SELECT
    field_name,
    json_type,
    count(*) AS messages,
    min(ingested_at) AS first_seen,
    max(ingested_at) AS last_seen,
    CASE
        WHEN field_name IN ('event_id', 'city', 'display_name', 'observed_at', 'collected_at')
            THEN json_type IN ('string', 'null')
        WHEN field_name IN (
            'latitude', 'longitude', 'temperature_c', 'relative_humidity_pct',
            'apparent_temperature_c', 'precipitation_mm', 'rain_mm', 'weather_code',
            'cloud_cover_pct', 'surface_pressure_hpa', 'wind_speed_kmh', 'wind_direction_deg'
        ) THEN json_type IN ('number', 'null')
        ELSE false
    END AS expected
FROM fields
GROUP BY 1, 2
