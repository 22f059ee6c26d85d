WITH days AS (
    SELECT
        city,
        hour_start::DATE AS day,
        date_trunc('month', hour_start)::DATE AS month_start,
        min(min_temperature_c) AS low,
        max(max_temperature_c) AS high,
        round(sum(total_precipitation_mm), 6) AS amount
    FROM gold_hours
    WHERE isfinite(min_temperature_c) AND min_temperature_c BETWEEN -100 AND 70
        AND isfinite(max_temperature_c) AND max_temperature_c BETWEEN -100 AND 70
        AND isfinite(total_precipitation_mm) AND total_precipitation_mm >= 0
    GROUP BY ALL
    HAVING count(*) >= 18
),
periods AS (
    SELECT opening.day AS first_day, closing.day AS last_day, city,
        count(*) AS length, sum(inside.amount) AS total, max(inside.amount) < 1 AS is_dry
    FROM days AS opening
    JOIN days AS closing USING (city)
    JOIN days AS inside USING (city)
    WHERE closing.day - opening.day < 31 AND inside.day BETWEEN opening.day AND closing.day
    GROUP BY ALL
    HAVING count(*) = closing.day - opening.day + 1
),
endings AS (
    SELECT
        days.*,
        max(length) FILTER (is_dry AND first_day >= month_start) AS dry_days,
        max(total) FILTER (length = 5) AS five_days
    FROM days
    JOIN periods ON periods.city = days.city AND last_day = day
    GROUP BY ALL
)
SELECT
    city,
    month_start,
    count(*) AS days_counted,
    count(*) FILTER (low < 0) AS frost_days,
    count(*) FILTER (low > 20) AS tropical_nights,
    count(*) FILTER (high > 25) AS summer_days,
    count(*) FILTER (amount >= 1) AS wet_days,
    coalesce(max(dry_days), 0) AS longest_dry_days,
    max(five_days) AS max_5day_mm
FROM endings
GROUP BY ALL
