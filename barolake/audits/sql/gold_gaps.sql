SELECT
    city,
    previous + INTERVAL 1 HOUR AS gap_start,
    hour_start - INTERVAL 1 HOUR AS gap_end,
    (epoch_us(hour_start) - epoch_us(previous)) // 3600000000 - 1 AS missing_hours
FROM (
    SELECT *, lag(hour_start) OVER (PARTITION BY city ORDER BY hour_start) AS previous
    FROM gold_hours
)
WHERE missing_hours >= 1
