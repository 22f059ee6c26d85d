-- Live responses with zoneless UTC times, and the current object of the successful ones.
SELECT
    * REPLACE (collected_at AT TIME ZONE 'UTC' AS collected_at),
    CASE WHEN http_status = 200 THEN TRY_CAST(body AS JSON) -> 'current' END AS conditions,
    conditions ->> 'time' AS time_text,
    $instant AS observed_at
FROM current_responses
