SELECT min(hour_start) AS first_record, max(hour_start) AS last_record, count(*) AS total_records
FROM gold_hours
