WITH latest AS (
    SELECT city, max(observed_at) AS last_observed_at
    FROM $placeable_silver
    WHERE source = 'live'
    GROUP BY city
)
SELECT
    coalesce(city, name) AS city,
    name IS NOT NULL AS listed,
    last_observed_at,
    (epoch_us(max(last_observed_at) OVER ()) - epoch_us(last_observed_at))
        // 1000000 AS seconds_behind,
    CASE
        WHEN seconds_behind IS NULL THEN 'never' WHEN seconds_behind > 1800 THEN 'stale'
        ELSE 'fresh'
    END AS status
FROM latest
FULL JOIN (SELECT DISTINCT name FROM locations WHERE name IS NOT NULL) ON name = city
