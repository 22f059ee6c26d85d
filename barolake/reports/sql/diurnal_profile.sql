SELECT
    city,
    hour(hour_start)::INTEGER AS hour_of_day,
    count(*) AS samples,
    avg(avg_temperature_c) AS mean_c,
    median(avg_temperature_c) AS median_c,
    stddev_samp(avg_temperature_c) AS stddev_c
FROM $valid_hours
GROUP BY ALL
