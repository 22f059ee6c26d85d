SELECT
    city,
    hour_start::DATE AS observation_date,
    coalesce(sum(total_precipitation_mm), 0) AS total_precipitation_mm,
    count(total_precipitation_mm) AS hours_counted
FROM gold_hours
GROUP BY ALL
