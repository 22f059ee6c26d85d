-- Archive responses with zoneless UTC times, and the hourly object and times of the usable ones.
SELECT
    * EXCLUDE (body) REPLACE (collected_at AT TIME ZONE 'UTC' AS collected_at),
    CASE WHEN http_status = 200 THEN TRY_CAST(body AS JSON) -> 'hourly' END AS hourly,
    CASE WHEN json_type(hourly -> 'time') = 'ARRAY' THEN hourly ->> '$$.time[*]' END AS times
FROM archive_responses
