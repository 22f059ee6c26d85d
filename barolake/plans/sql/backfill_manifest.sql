WITH fresh AS $latest_archive_rows
SELECT 'day' AS level, city, observation_date, count(*) AS rows_written
FROM fresh
GROUP BY city, observation_date
UNION ALL
SELECT 'city', city, NULL, count(*) FROM fresh GROUP BY city
UNION ALL
SELECT 'total', NULL, NULL, count(*) FROM fresh
