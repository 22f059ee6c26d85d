SELECT city, hour_start, total_precipitation_mm AS amount
FROM gold_hours
WHERE isfinite(total_precipitation_mm) AND total_precipitation_mm > 0
