SELECT
    city,
    hour_start::DATE AS observation_date,
    avg(avg_humidity_pct) AS avg_humidity_pct,
    count(avg_humidity_pct) AS hours_counted
FROM gold_hours
GROUP BY ALL
