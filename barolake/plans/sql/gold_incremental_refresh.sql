WITH observations AS (
    SELECT *, date_trunc('hour', observed_at) AS clock_hour FROM $placeable_silver
),
news AS (
    SELECT city, clock_hour
    FROM observations
    WHERE (collected_at <= (SELECT max(updated_at) - INTERVAL 1 HOUR FROM gold_hours)) IS NOT TRUE
)
SELECT *
FROM $upserted_hours AS hours
WHERE action = 'insert' OR EXISTS (
    SELECT 1 FROM news WHERE news.city = hours.city AND news.clock_hour = hours.hour_start
)
