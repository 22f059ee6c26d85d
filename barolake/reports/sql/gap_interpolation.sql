WITH steps AS (
    SELECT
        city,
        hour_start,
        avg_temperature_c AS from_c,
        lead(avg_temperature_c) OVER in_order AS to_c,
        epoch(lead(hour_start) OVER in_order - hour_start) / 3600 AS hours_apart
    FROM $valid_hours
    WINDOW in_order AS (PARTITION BY city ORDER BY hour_start)
)
SELECT city, hour_start, from_c AS temperature_c, false AS interpolated FROM steps
UNION ALL
SELECT
    city, hour_start + step * INTERVAL 1 HOUR, from_c + (to_c - from_c) * step / hours_apart, true
FROM (SELECT *, unnest(range(1, 7)) AS step FROM steps)
WHERE step < hours_apart AND hours_apart <= 7
