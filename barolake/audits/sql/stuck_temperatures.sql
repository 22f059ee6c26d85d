WITH numbered AS (
    SELECT
        *,
        count(*) FILTER (
            temperature_c <> previous_temperature_c
            OR observed_at > previous_at + INTERVAL 60 MINUTE
        ) OVER (PARTITION BY city ORDER BY observed_at) AS run
    FROM $reading_steps
)
SELECT
    city,
    min(observed_at) AS started_at,
    max(observed_at) AS ended_at,
    min(temperature_c) AS temperature_c,
    count(*) AS readings
FROM numbered
GROUP BY city, run
HAVING ended_at >= started_at + INTERVAL 3 HOUR
