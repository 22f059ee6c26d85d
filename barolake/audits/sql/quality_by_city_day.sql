SELECT
    source,
    city,
    observation_date,
    count(*) AS total_rows,
    count(*) - count(event_id) AS null_event_id,
    count(*) - count(city) AS null_city,
    count(*) - count(observed_at) AS null_observed_at,
    count(*) FILTER (temperature_c NOT BETWEEN -100 AND 70) AS invalid_temperature,
    null_event_id + null_city + null_observed_at + invalid_temperature = 0 AS passed
FROM $silver_union
GROUP BY 1, 2, 3
