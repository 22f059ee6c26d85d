SELECT
    grain,
    city,
    date_trunc(grain, hour_start)::DATE AS period_start,
    avg(avg_temperature_c) AS avg_temperature_c,
    min(min_temperature_c) AS min_temperature_c,
    max(max_temperature_c) AS max_temperature_c,
    coalesce(sum(total_precipitation_mm), 0) AS total_precipitation_mm,
    count(*) AS hours_counted
FROM (SELECT *, unnest(['week', 'month']) AS grain FROM gold_hours)
GROUP BY ALL
