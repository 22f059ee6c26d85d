WITH candidates AS (
    SELECT * FROM $placeable_silver WHERE coalesce(temperature_c, 0) BETWEEN -100 AND 70
        AND isfinite(coalesce(temperature_c, 0))
),
observations AS $preferred_copies
SELECT * FROM $rollup_of_observations
