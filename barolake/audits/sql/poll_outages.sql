WITH numbered AS (
    SELECT
        *,
        count(*) FILTER (NOT failed) OVER in_order AS successes,
        lead(polled_at) OVER in_order AS next_at
    FROM $polls
    WINDOW in_order AS (PARTITION BY location_id ORDER BY polled_at, poll_id)
)
SELECT
    location_id,
    first(poll_id ORDER BY polled_at, poll_id) AS first_poll_id,
    min(polled_at) AS started_at,
    max(polled_at) AS last_failed_at,
    count(*) AS failed_polls,
    last(next_at ORDER BY polled_at, poll_id) AS recovered_at
FROM numbered
WHERE failed
GROUP BY location_id, successes
HAVING count(*) >= 2
