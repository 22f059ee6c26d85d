SELECT *, round(temperature_c - previous_temperature_c, 6) AS change_c
FROM $reading_steps
WHERE observed_at <= previous_at + INTERVAL 60 MINUTE AND abs(change_c) > 10
