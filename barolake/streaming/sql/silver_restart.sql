WITH messages AS (
    SELECT *, if(ingested_at < TIMESTAMP '2026-09-04 16:00', 1, 2) AS written_in_run
    FROM $valid_messages
)
SELECT event_id, city, observed_at, observation_date, written_in_run
FROM messages
WHERE written_in_run = 1 OR observed_at > (
    SELECT coalesce(date_trunc('millisecond', max(observed_at)) - INTERVAL 30 MINUTE, '-infinity')
    FROM messages
    WHERE written_in_run = 1
)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY written_in_run) = 1
