-- Per city and date, the rows of the latest archive response that has any there.
SELECT * EXCLUDE (request_id)
FROM $explode_archive
QUALIFY rank() OVER (
    PARTITION BY city, observation_date ORDER BY collected_at DESC, request_id DESC
) = 1
