WITH chosen AS (
    SELECT city, row_number() OVER (ORDER BY count(*) DESC, city) AS place
    FROM gold_hours
    GROUP BY city
    QUALIFY place <= 5
)
SELECT
    hour_start::DATE AS observation_date,
    (SELECT city FROM chosen WHERE place = 1) AS city_1,
    (SELECT city FROM chosen WHERE place = 2) AS city_2,
    (SELECT city FROM chosen WHERE place = 3) AS city_3,
    (SELECT city FROM chosen WHERE place = 4) AS city_4,
    (SELECT city FROM chosen WHERE place = 5) AS city_5,
    avg(avg_temperature_c) FILTER (place = 1) AS temperature_1,
    avg(avg_temperature_c) FILTER (place = 2) AS temperature_2,
    avg(avg_temperature_c) FILTER (place = 3) AS temperature_3,
    avg(avg_temperature_c) FILTER (place = 4) AS temperature_4,
    avg(avg_temperature_c) FILTER (place = 5) AS temperature_5
FROM gold_hours
JOIN chosen USING (city)
GROUP BY 1
