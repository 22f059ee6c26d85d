SELECT
    own.city,
    own.hour_start,
    own.avg_temperature_c,
    count(*) AS neighbours,
    median(other.avg_temperature_c) AS neighbour_median_c,
    round(own.avg_temperature_c - neighbour_median_c, 6) AS deviation_c,
    neighbours >= 3 AND abs(deviation_c) > 5 AS suspect
FROM $valid_hours AS own
JOIN $city_distances AS near
    ON near.city = own.city AND near.neighbour <> own.city AND near.distance_km <= 50
JOIN $valid_hours AS other ON other.city = near.neighbour AND other.hour_start = own.hour_start
GROUP BY 1, 2, 3
