WITH wanted AS (
    SELECT DISTINCT name AS city, DATE '2026-08-26' + unnest(range(9))::INTEGER AS day
    FROM locations
    WHERE name IS NOT NULL
),
days AS (
    SELECT wanted.city, day, 24 - count(DISTINCT hour(observed_at)) AS missing
    FROM wanted
    LEFT JOIN $silver_union AS silver ON silver.city = wanted.city AND observed_at::DATE = day
    GROUP BY ALL
),
numbered AS (
    SELECT *, count(*) FILTER (missing = 0) OVER (PARTITION BY city ORDER BY day) AS run FROM days
)
SELECT city, min(day) AS start_date, max(day) AS end_date, sum(missing)::BIGINT AS missing_hours
FROM numbered
WHERE missing > 0
GROUP BY city, run
