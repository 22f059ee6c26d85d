WITH observations AS (
    SELECT
        *,
        date_trunc('hour', observed_at) AS hour_start,
        coalesce(observed_at < TIMESTAMP '2026-09-03 00:00:00', false) AS old
    FROM $silver_union
),
loaded AS (
    SELECT city, hour_start, bool_and(coalesce(updated_at > collected_at, false)) AS taken
    FROM observations
    JOIN gold_hours USING (city, hour_start)
    WHERE old
    GROUP BY ALL
),
judged AS (
    SELECT
        'bronze' AS layer,
        ingested_at::DATE AS data_date,
        ingested_at < TIMESTAMP '2026-09-04 12:00:00' AS old,
        reason IS NOT NULL OR event_id IN (SELECT event_id FROM silver_live) AS taken
    FROM $parsed_bronze
    UNION ALL
    SELECT source, observed_at::DATE, old, taken
    FROM observations
    LEFT JOIN loaded USING (city, hour_start)
)
SELECT
    layer,
    data_date,
    count(*) FILTER (NOT old) AS recent_rows,
    count(*) FILTER (old AND taken IS NOT TRUE) AS held_rows,
    count(*) FILTER (old AND taken) AS expired_rows
FROM judged
GROUP BY ALL
