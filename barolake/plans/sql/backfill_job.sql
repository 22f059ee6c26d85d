WITH fresh AS $latest_archive_rows
SELECT * FROM fresh
UNION ALL
SELECT * FROM silver_history ANTI JOIN fresh USING (city, observation_date)
