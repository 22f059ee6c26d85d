SELECT
    city,
    count(*) AS messages,
    count(*) FILTER (lateness >= 1800e6) AS late_messages,
    count(DISTINCT event_id)
        - count(DISTINCT event_id) FILTER (lateness < 1800e6) AS events_at_risk,
    max(lateness) // 1000000 AS max_lateness_seconds
FROM $message_lateness
GROUP BY city
