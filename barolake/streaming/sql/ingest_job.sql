SELECT
    city AS message_key,
    * EXCLUDE (response_id) REPLACE (
        if(isfinite(latitude), latitude, NULL) AS latitude,
        if(isfinite(longitude), longitude, NULL) AS longitude
    )
FROM $live_events
