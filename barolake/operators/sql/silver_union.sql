SELECT
    * REPLACE (
        observed_at AT TIME ZONE 'UTC' AS observed_at,
        collected_at AT TIME ZONE 'UTC' AS collected_at
    ),
    'live' AS source
FROM silver_live
UNION ALL
SELECT * REPLACE (weather_code::DOUBLE AS weather_code), 'history' FROM silver_history
