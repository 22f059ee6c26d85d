-- The event of each live response that gives one.
SELECT
    response_id,
    sha256(name || '|' || time_text) AS event_id,
    name AS city,
    display_name,
    latitude,
    longitude,
    time_text AS observed_at,
    strftime(collected_at, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS collected_at,
    TRY_CAST((conditions -> 'temperature_2m')::VARCHAR AS DOUBLE) AS temperature_c,
    TRY_CAST((conditions -> 'relative_humidity_2m')::VARCHAR AS DOUBLE) AS relative_humidity_pct,
    TRY_CAST((conditions -> 'apparent_temperature')::VARCHAR AS DOUBLE) AS apparent_temperature_c,
    TRY_CAST((conditions -> 'precipitation')::VARCHAR AS DOUBLE) AS precipitation_mm,
    TRY_CAST((conditions -> 'rain')::VARCHAR AS DOUBLE) AS rain_mm,
    TRY_CAST((conditions -> 'weather_code')::VARCHAR AS DOUBLE) AS weather_code,
    TRY_CAST((conditions -> 'cloud_cover')::VARCHAR AS DOUBLE) AS cloud_cover_pct,
    TRY_CAST((conditions -> 'surface_pressure')::VARCHAR AS DOUBLE) AS surface_pressure_hpa,
    TRY_CAST((conditions -> 'wind_speed_10m')::VARCHAR AS DOUBLE) AS wind_speed_kmh,
    TRY_CAST((conditions -> 'wind_direction_10m')::VARCHAR AS DOUBLE) AS wind_direction_deg
FROM $live_calls
JOIN locations USING (location_id)
WHERE name IS NOT NULL AND time_text IS NOT NULL
