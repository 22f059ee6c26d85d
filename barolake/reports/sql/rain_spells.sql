WITH steps AS (
    SELECT *, lag(hour_start) OVER (PARTITION BY city ORDER BY hour_start) AS previous
    FROM $wet_hours
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (hour_start <> previous + INTERVAL 1 HOUR)
            OVER (PARTITION BY city ORDER BY hour_start) AS spell
    FROM steps
)
SELECT
    city,
    min(hour_start) AS first_hour,
    max(hour_start) AS last_hour,
    count(*) AS wet_hours,
    sum(amount) AS total_mm,
    max(amount) AS peak_mm,
    first(hour_start ORDER BY amount DESC, hour_start) AS peak_hour
FROM numbered
GROUP BY city, spell
