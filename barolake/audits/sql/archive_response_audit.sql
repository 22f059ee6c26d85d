WITH asked AS (
    SELECT
        *,
        list_transform(times, lambda time_text: $instant) AS instants,
        list_transform(
            [
                'temperature_2m', 'relative_humidity_2m', 'apparent_temperature', 'precipitation',
                'rain', 'weather_code', 'cloud_cover', 'surface_pressure', 'wind_speed_10m',
                'wind_direction_10m'
            ],
            lambda name: if(
                json_type(hourly -> name) = 'ARRAY', json_array_length(hourly -> name), NULL
            )
        ) AS sizes,
        if(times IS NULL, NULL, sizes) AS lengths
    FROM $archive_calls
)
SELECT
    request_id,
    location_id,
    CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
        WHEN times IS NULL THEN 'unusable'
        ELSE 'parsed'
    END AS status,
    24 * greatest(end_date - start_date + 1, 0) AS expected_hours,
    len(times) AS time_entries,
    len(times) - list_count(instants) AS bad_times,
    expected_hours - list_unique([
        date_trunc('hour', t) FOR t IN instants IF t::DATE BETWEEN start_date AND end_date
    ])::BIGINT AS missing_hours,
    len([n FOR n IN lengths IF n IS NULL])::INTEGER AS absent_arrays,
    len([n FOR n IN lengths IF n < len(times)])::INTEGER AS short_arrays,
    len([n FOR n IN lengths IF n > len(times)])::INTEGER AS long_arrays
FROM asked
