WITH messages AS (
    SELECT *, date_trunc('hour', ingested_at) AS batch_hour FROM $parsed_bronze
),
limits AS (
    SELECT
        batch_hour,
        date_trunc('millisecond', max(max(observed_at) FILTER (reason IS NULL)) OVER (
            ORDER BY batch_hour ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING
        )) - INTERVAL 30 MINUTE AS too_late
    FROM messages
    GROUP BY batch_hour
)
SELECT event_id, city, observed_at, batch_hour
FROM messages
JOIN limits USING (batch_hour)
WHERE reason IS NULL AND (too_late IS NULL OR observed_at > too_late)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY batch_hour) = 1
