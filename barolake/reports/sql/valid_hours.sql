SELECT *
FROM gold_hours
WHERE isfinite(avg_temperature_c) AND avg_temperature_c BETWEEN -100 AND 70
