WITH city_days AS (
    SELECT
        city,
        hour_start::DATE AS observation_date,
        avg(avg_temperature_c) FILTER (
            isfinite(avg_temperature_c) AND avg_temperature_c BETWEEN -100 AND 70
        ) AS temperature,
        coalesce(sum(total_precipitation_mm) FILTER (isfinite(total_precipitation_mm)), 0) AS amount
    FROM gold_hours
    GROUP BY ALL
)
SELECT
    floor(latitude)::INTEGER AS cell_latitude,
    floor(longitude)::INTEGER AS cell_longitude,
    observation_date,
    count(*) AS cities,
    avg(temperature) AS avg_temperature_c,
    avg(amount) AS avg_precipitation_mm,
    max(amount) AS max_precipitation_mm
FROM city_days
JOIN $city_positions USING (city)
GROUP BY ALL
