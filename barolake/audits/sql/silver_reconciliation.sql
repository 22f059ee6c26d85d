WITH landed AS (
    SELECT event_id, min(observation_date) AS day, count(*) AS messages
    FROM $valid_messages
    GROUP BY event_id
),
stored AS (
    SELECT event_id, min(observation_date) AS day, count(*) AS copies
    FROM silver_live
    WHERE event_id IS NOT NULL
    GROUP BY event_id
)
SELECT
    least(landed.day, stored.day) AS observation_date,
    coalesce(sum(messages), 0)::BIGINT AS messages,
    count(*) FILTER (landed.messages > 0 AND copies > 0) AS kept_events,
    count(*) FILTER (copies IS NULL) AS missing_events,
    count(*) FILTER (landed.messages IS NULL) AS unbacked_events,
    coalesce(sum(copies - 1), 0)::BIGINT AS repeated_rows
FROM landed
FULL JOIN stored USING (event_id)
GROUP BY 1
