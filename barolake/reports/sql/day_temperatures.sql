SELECT city, hour_start::DATE AS day, avg(avg_temperature_c) AS day_c, count(*) AS hours
FROM $valid_hours
GROUP BY ALL
