SELECT
    city,
    (floor(wind_direction_deg / 22.5 + 0.5) % 16)::INTEGER AS sector,
    count(*) AS observations,
    count(*) / sum(count(*)) OVER (PARTITION BY city) AS share,
    avg(wind_speed_kmh) AS avg_wind_speed_kmh,
    max(wind_speed_kmh) AS max_wind_speed_kmh
FROM $silver_union
WHERE city IS NOT NULL
    AND isfinite(wind_direction_deg) AND wind_direction_deg BETWEEN 0 AND 360
    AND isfinite(wind_speed_kmh) AND wind_speed_kmh > 0
GROUP BY 1, 2
