WITH stored AS (
    SELECT 'bronze' AS layer, coalesce(city, event_key) AS city FROM $parsed_bronze
    UNION ALL
    SELECT source, city FROM $silver_union
    UNION ALL
    SELECT 'gold', city FROM gold_hours
),
judged AS (
    SELECT *, city IS NULL OR EXISTS (SELECT 1 FROM locations WHERE name = city) AS stays
    FROM stored
)
SELECT
    layer, city, count(*) FILTER (stays) AS kept_rows, count(*) FILTER (NOT stays) AS archived_rows
FROM judged
GROUP BY ALL
