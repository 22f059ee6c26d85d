SELECT
    now.city,
    now.hour_start,
    now.avg_temperature_c,
    avg(past.avg_temperature_c) AS normal_c,
    (now.avg_temperature_c - normal_c) / stddev_samp(past.avg_temperature_c) AS z_score,
    abs(round(z_score, 6)) > 3 AS anomalous
FROM (SELECT *, unnest(range(1, 31)) AS days_back FROM $valid_hours) AS now
JOIN $valid_hours AS past
    ON past.city = now.city AND past.hour_start = now.hour_start - days_back * INTERVAL 1 DAY
GROUP BY 1, 2, 3
HAVING count(*) >= 7 AND min(past.avg_temperature_c) < max(past.avg_temperature_c)
