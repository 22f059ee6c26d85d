SELECT
    city,
    date_trunc('month', day)::DATE AS month_start,
    count(*) AS days_counted,
    sum(greatest(18 - day_c, 0)) AS heating_degree_days,
    sum(greatest(day_c - 18, 0)) AS cooling_degree_days
FROM $day_temperatures
GROUP BY ALL
