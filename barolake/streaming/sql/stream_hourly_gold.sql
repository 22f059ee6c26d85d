WITH observations AS (SELECT * FROM $placeable_silver WHERE source = 'live')
SELECT * FROM $rollup_of_observations
