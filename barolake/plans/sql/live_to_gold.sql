WITH observations AS (
    SELECT built.* REPLACE (calls.observed_at AS observed_at)
    FROM $live_events AS built
    JOIN $live_calls AS calls USING (response_id)
    WHERE calls.observed_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY city, time_text ORDER BY calls.collected_at, response_id
    ) = 1
)
SELECT * FROM $rollup_of_observations
