SELECT
    location_id,
    poll_id,
    count(*) AS calls,
    min(collected_at) AS polled_at,
    count(*) FILTER (http_status = 200) = 0 AS failed,
    max(collected_at) FILTER (observed_at IS NOT NULL) AS usable_at
FROM $live_calls
GROUP BY ALL
