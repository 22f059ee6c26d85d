SELECT
    *,
    CASE
        WHEN name IS NULL THEN 'no_name'
        WHEN (abs(latitude) <= 90 AND abs(longitude) <= 180) IS NOT TRUE THEN 'no_position'
        WHEN location_id > min(location_id) OVER (PARTITION BY name) THEN 'repeated_name'
        WHEN location_id > min(location_id) OVER (
            PARTITION BY lower(regexp_replace(name, '[\s\pZ]', '', 'g'))
        ) THEN 'similar_name'
        WHEN display_name IS NULL THEN 'no_label'
    END AS problem
FROM locations
