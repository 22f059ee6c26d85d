SELECT
    event_id,
    city,
    time_text,
    observed_at,
    count(*) AS messages,
    event_id = sha256(city || '|' || time_text) AS hash_ok,
    count(DISTINCT event_id) OVER (PARTITION BY city, observed_at) AS ids_for_instant
FROM $valid_messages
GROUP BY 1, 2, 3, 4
QUALIFY NOT hash_ok OR ids_for_instant > 1
