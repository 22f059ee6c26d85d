SELECT
    city,
    count(*) AS days_counted,
    min(day) AS first_date,
    max(day) AS last_date,
    avg(day_c) AS mean_c,
    regr_slope(day_c, day - DATE '2026-01-01') AS slope_c_per_day
FROM $day_temperatures
WHERE hours >= 18
GROUP BY city
HAVING count(*) >= 2
