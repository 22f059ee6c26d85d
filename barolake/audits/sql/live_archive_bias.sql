WITH means AS (
    SELECT source, city, observed_at, avg(temperature_c) AS mean_c FROM $valid_readings GROUP BY ALL
)
SELECT
    city,
    count(*) AS pairs,
    avg(history.mean_c - live.mean_c) AS bias_c,
    avg(abs(history.mean_c - live.mean_c)) AS mae_c,
    sqrt(avg((history.mean_c - live.mean_c) ** 2)) AS rmse_c
FROM means AS live
JOIN means AS history USING (city, observed_at)
WHERE live.source = 'live' AND history.source = 'history'
GROUP BY city
