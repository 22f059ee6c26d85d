SELECT
    city,
    hour_start::DATE AS observation_date,
    avg(avg_wind_speed_kmh) AS avg_wind_speed_kmh,
    max(max_wind_speed_kmh) AS max_wind_speed_kmh
FROM gold_hours
GROUP BY ALL
