SELECT
    city,
    row_number() OVER (
        PARTITION BY city ORDER BY round(distance_km, 6), neighbour
    )::INTEGER AS place,
    neighbour,
    distance_km
FROM $city_distances
WHERE city <> neighbour AND distance_km <= 100
QUALIFY place <= 5
