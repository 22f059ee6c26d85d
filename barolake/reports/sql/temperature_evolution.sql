SELECT city, hour_start, avg_temperature_c, min_temperature_c, max_temperature_c
FROM gold_hours
WHERE hour_start::DATE BETWEEN '2026-09-01' AND '2026-09-03'
ORDER BY city, hour_start
