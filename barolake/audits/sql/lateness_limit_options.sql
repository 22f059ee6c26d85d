WITH events AS (
    SELECT min(lateness) AS lateness FROM $message_lateness GROUP BY event_id
)
SELECT
    limit_minutes,
    (SELECT count(*) FROM events) AS events,
    (SELECT count(*) FROM events WHERE lateness // 60000000 >= limit_minutes) AS events_at_risk
FROM (SELECT unnest([5, 15, 30, 60, 180, 720, 1440]) AS limit_minutes)
