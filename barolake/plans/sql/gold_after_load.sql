-- Gold, but for its clock, after an upsert of the including statement's observations.
WITH fresh AS $rollup_of_observations
SELECT * FROM fresh
UNION ALL
SELECT * EXCLUDE (updated_at) FROM gold_hours ANTI JOIN fresh USING (city, hour_start)
