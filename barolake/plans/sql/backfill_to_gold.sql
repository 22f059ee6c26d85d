WITH after_backfill AS (
    SELECT * EXCLUDE (source) FROM $silver_union WHERE source = 'live'
    UNION ALL
    SELECT * FROM $backfill_job
),
observations AS (
    SELECT *
    FROM after_backfill AS silver
    SEMI JOIN $latest_archive_rows AS touched
        ON touched.city = silver.city AND touched.observation_date = silver.observed_at::DATE
)
SELECT * FROM $upserted_hours
