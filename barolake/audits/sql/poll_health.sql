SELECT
    location_id,
    name AS city,
    coalesce(sum(calls), 0)::BIGINT AS calls,
    count(poll_id) AS polls,
    count(*) FILTER (calls > 1) AS retried_polls,
    count(*) FILTER (failed) AS failed_polls,
    count(usable_at) AS usable_polls,
    count(poll_id) - failed_polls - usable_polls AS unusable_polls,
    max(usable_at) AS last_usable_at
FROM locations
FULL JOIN $polls USING (location_id)
GROUP BY 1, 2
