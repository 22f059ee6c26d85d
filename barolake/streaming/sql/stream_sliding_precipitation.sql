SELECT
    city,
    time_bucket(INTERVAL 15 MINUTE, observed_at) - steps_back * INTERVAL 15 MINUTE AS window_start,
    window_start + INTERVAL 3 HOUR AS window_end,
    round(sum(precipitation_mm), 6) AS total_mm,
    count(*) AS wet_readings,
    total_mm >= 5 AS alert
FROM (SELECT *, unnest(range(12)) AS steps_back FROM $placeable_silver)
WHERE source = 'live' AND isfinite(precipitation_mm) AND precipitation_mm > 0
GROUP BY 1, 2
