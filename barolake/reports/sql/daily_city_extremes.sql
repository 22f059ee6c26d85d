WITH days AS (
    SELECT
        hour_start::DATE AS observation_date,
        city,
        max(max_temperature_c) FILTER (
            isfinite(max_temperature_c) AND max_temperature_c BETWEEN -100 AND 70
        ) AS warmest,
        min(min_temperature_c) FILTER (
            isfinite(min_temperature_c) AND min_temperature_c BETWEEN -100 AND 70
        ) AS coldest
    FROM gold_hours
    GROUP BY ALL
)
SELECT
    observation_date,
    kind,
    row_number() OVER (
        PARTITION BY observation_date, kind
        ORDER BY if(kind = 'warmest', -temperature_c, temperature_c), city
    )::INTEGER AS place,
    city,
    temperature_c
FROM days UNPIVOT (temperature_c FOR kind IN (warmest, coldest))
QUALIFY place <= 10
