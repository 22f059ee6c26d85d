WITH readings AS (SELECT city, hour_start, avg_temperature_c AS value FROM $valid_hours),
offsets AS (
    SELECT pairs.city, neighbour, distance_km, avg(own.value - other.value) AS difference
    FROM $nearest_cities AS pairs
    JOIN readings AS own ON own.city = pairs.city
    JOIN readings AS other ON other.city = neighbour AND other.hour_start = own.hour_start
    GROUP BY ALL
    HAVING count(*) >= 24
)
SELECT
    offsets.city,
    other.hour_start,
    sum((value + difference) / greatest(distance_km, 1) ^ 2)
        / sum(1 / greatest(distance_km, 1) ^ 2) AS temperature_c,
    count(*)::INTEGER AS donors
FROM offsets
JOIN readings AS other ON other.city = neighbour
ANTI JOIN readings AS own ON own.city = offsets.city AND own.hour_start = other.hour_start
WHERE other.hour_start > (SELECT min(hour_start) FROM readings WHERE city = offsets.city)
GROUP BY ALL
