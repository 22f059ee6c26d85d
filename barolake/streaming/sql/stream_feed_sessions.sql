WITH steps AS (
    SELECT
        event_key,
        kafka_timestamp AS sent_at,
        lag(kafka_timestamp) OVER (PARTITION BY event_key ORDER BY kafka_timestamp) AS previous_at
    FROM $bronze_objects
    WHERE event_key IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (sent_at > previous_at + INTERVAL 10 MINUTE)
            OVER (PARTITION BY event_key ORDER BY sent_at) AS session
    FROM steps
)
SELECT event_key, min(sent_at) AS first_at, max(sent_at) AS last_at, count(*) AS messages
FROM numbered
GROUP BY event_key, session
