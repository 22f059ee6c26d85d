-- Every Bronze row with its event fields, and the reason if it is not a valid message.
SELECT
    * EXCLUDE (payload),
    payload ->> 'event_id' AS event_id,
    payload ->> 'city' AS city,
    payload ->> 'display_name' AS display_name,
    TRY_CAST((payload -> 'latitude')::VARCHAR AS DOUBLE) AS latitude,
    TRY_CAST((payload -> 'longitude')::VARCHAR AS DOUBLE) AS longitude,
    payload ->> 'observed_at' AS time_text,
    $instant AS observed_at,
    (SELECT $instant FROM (SELECT payload ->> 'collected_at' AS time_text)) AS collected_at,
    TRY_CAST((payload -> 'temperature_c')::VARCHAR AS DOUBLE) AS temperature_c,
    TRY_CAST((payload -> 'relative_humidity_pct')::VARCHAR AS DOUBLE) AS relative_humidity_pct,
    TRY_CAST((payload -> 'apparent_temperature_c')::VARCHAR AS DOUBLE) AS apparent_temperature_c,
    TRY_CAST((payload -> 'precipitation_mm')::VARCHAR AS DOUBLE) AS precipitation_mm,
    TRY_CAST((payload -> 'rain_mm')::VARCHAR AS DOUBLE) AS rain_mm,
    TRY_CAST((payload -> 'weather_code')::VARCHAR AS DOUBLE) AS weather_code,
    TRY_CAST((payload -> 'cloud_cover_pct')::VARCHAR AS DOUBLE) AS cloud_cover_pct,
    TRY_CAST((payload -> 'surface_pressure_hpa')::VARCHAR AS DOUBLE) AS surface_pressure_hpa,
    TRY_CAST((payload -> 'wind_speed_kmh')::VARCHAR AS DOUBLE) AS wind_speed_kmh,
    TRY_CAST((payload -> 'wind_direction_deg')::VARCHAR AS DOUBLE) AS wind_direction_deg,
    observed_at::DATE AS observation_date,
    CASE
        WHEN coalesce(raw_payload, '') = '' THEN 'no_payload'
        WHEN payload IS NULL THEN 'not_an_object'
        WHEN event_id IS NULL THEN 'null_event_id'
        WHEN city IS NULL THEN 'null_city'
        WHEN time_text IS NULL THEN 'null_observed_at'
        WHEN observed_at IS NULL THEN 'bad_observed_at'
    END AS reason
FROM $bronze_objects
