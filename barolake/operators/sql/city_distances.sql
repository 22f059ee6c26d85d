-- The distance between any two cities at most a degree of latitude (111 km) apart, or the same.
SELECT
    a.city,
    b.city AS neighbour,
    2 * 6371 * asin(least(1, sqrt(
        sin(radians(b.latitude - a.latitude) / 2) ** 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * sin(radians(b.longitude - a.longitude) / 2) ** 2
    ))) AS distance_km
FROM $city_positions AS a
JOIN $city_positions AS b ON b.latitude BETWEEN a.latitude - 1 AND a.latitude + 1
