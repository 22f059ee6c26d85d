-- Each city's one live reading per instant, beside the reading before it.
SELECT
    city,
    observed_at,
    lag(observed_at) OVER in_order AS previous_at,
    min(temperature_c) AS temperature_c,
    lag(min(temperature_c)) OVER in_order AS previous_temperature_c
FROM $valid_readings
WHERE source = 'live'
GROUP BY city, observed_at
WINDOW in_order AS (PARTITION BY city ORDER BY observed_at)
