WITH records AS (
    SELECT city, 'high' AS kind, max(max_temperature_c) AS record_c
    FROM gold_hours
    WHERE isfinite(max_temperature_c) AND max_temperature_c BETWEEN -100 AND 70
    GROUP BY city
    UNION ALL
    SELECT city, 'low', min(min_temperature_c)
    FROM gold_hours
    WHERE isfinite(min_temperature_c) AND min_temperature_c BETWEEN -100 AND 70
    GROUP BY city
)
SELECT DISTINCT city, observed_at, kind, temperature_c, record_c
FROM $valid_readings
JOIN records USING (city)
WHERE source = 'live' AND if(kind = 'high', temperature_c > record_c, temperature_c < record_c)
