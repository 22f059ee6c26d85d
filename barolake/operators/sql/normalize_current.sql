SELECT
    response_id,
    CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'call_failed'
        WHEN name IS NULL THEN 'unknown_location'
        WHEN event_id IS NULL THEN 'no_observation'
    END AS skip_reason,
    built.* EXCLUDE (response_id)
FROM current_responses
LEFT JOIN locations USING (location_id)
LEFT JOIN $live_events AS built USING (response_id)
