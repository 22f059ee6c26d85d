WITH observations AS (SELECT * FROM $batch_dedup UNION ALL SELECT * FROM $latest_archive_rows)
SELECT * FROM $rollup_of_observations
