WITH entries AS (
    SELECT
        request_id,
        location_id,
        collected_at,
        unnest(times) AS time_text,
        unnest(hourly -> '$$.temperature_2m[*]') AS temperature_2m,
        unnest(hourly -> '$$.relative_humidity_2m[*]') AS relative_humidity_2m,
        unnest(hourly -> '$$.apparent_temperature[*]') AS apparent_temperature,
        unnest(hourly -> '$$.precipitation[*]') AS precipitation,
        unnest(hourly -> '$$.rain[*]') AS rain,
        unnest(hourly -> '$$.weather_code[*]') AS weather_code,
        unnest(hourly -> '$$.cloud_cover[*]') AS cloud_cover,
        unnest(hourly -> '$$.surface_pressure[*]') AS surface_pressure,
        unnest(hourly -> '$$.wind_speed_10m[*]') AS wind_speed_10m,
        unnest(hourly -> '$$.wind_direction_10m[*]') AS wind_direction_10m
    FROM $archive_calls
)
SELECT
    request_id,
    sha256(name || '|' || time_text) AS event_id,
    name AS city,
    display_name,
    latitude,
    longitude,
    $instant AS observed_at,
    collected_at,
    TRY_CAST(temperature_2m::VARCHAR AS DOUBLE) AS temperature_c,
    TRY_CAST(relative_humidity_2m::VARCHAR AS DOUBLE) AS relative_humidity_pct,
    TRY_CAST(apparent_temperature::VARCHAR AS DOUBLE) AS apparent_temperature_c,
    TRY_CAST(precipitation::VARCHAR AS DOUBLE) AS precipitation_mm,
    TRY_CAST(rain::VARCHAR AS DOUBLE) AS rain_mm,
    TRY_CAST(weather_code::VARCHAR AS DOUBLE) AS weather_code,
    TRY_CAST(cloud_cover::VARCHAR AS DOUBLE) AS cloud_cover_pct,
    TRY_CAST(surface_pressure::VARCHAR AS DOUBLE) AS surface_pressure_hpa,
    TRY_CAST(wind_speed_10m::VARCHAR AS DOUBLE) AS wind_speed_kmh,
    TRY_CAST(wind_direction_10m::VARCHAR AS DOUBLE) AS wind_direction_deg,
    observed_at::DATE AS observation_date
FROM entries
JOIN locations USING (location_id)
WHERE name IS NOT NULL AND observed_at IS NOT NULL
