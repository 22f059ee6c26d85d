-- Each valid message's lateness in microseconds.
SELECT
    city,
    event_id,
    greatest(0, max(epoch_us(observed_at)) OVER (
        ORDER BY epoch_us(ingested_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - epoch_us(observed_at)) AS lateness
FROM $valid_messages
