WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT
        city,
        hour_start,
        avg_temperature_c,
        row_number() OVER in_order AS place,
        0.5 ** (epoch(hour_start - lag(hour_start) OVER in_order) / 3600 / 6) AS weight
    FROM $valid_hours
    WINDOW in_order AS (PARTITION BY city ORDER BY hour_start)
),
smoothed AS (
    SELECT *, avg_temperature_c AS smoothed_c FROM numbered WHERE place = 1
    UNION ALL
    SELECT next.*, next.weight * smoothed_c + (1 - next.weight) * next.avg_temperature_c
    FROM smoothed
    JOIN numbered AS next ON next.city = smoothed.city AND next.place = smoothed.place + 1
)
SELECT city, hour_start, avg_temperature_c, smoothed_c FROM smoothed
