WITH parsed AS $parsed_bronze,
repaired AS (
    SELECT
        *,
        CASE
            WHEN observed_at IS NULL THEN NULL
            WHEN event_id IS NULL THEN sha256(city || '|' || time_text)
            WHEN city IS NULL AND sha256(event_key || '|' || time_text) = event_id THEN event_id
        END AS id
    FROM parsed
    WHERE reason IS NOT NULL
),
known AS (
    SELECT event_id FROM parsed WHERE reason IS NULL UNION SELECT event_id FROM silver_live
)
SELECT
    kafka_topic, kafka_partition, kafka_offset, ingested_at,
    CASE
        WHEN id IS NULL THEN 'unrepairable'
        WHEN id IN (SELECT event_id FROM known) THEN 'known'
        WHEN row_number() OVER arrival = 1 THEN 'recovered'
        ELSE 'repeat'
    END AS outcome,
    id AS event_id,
    if(id IS NULL, NULL, coalesce(city, event_key)) AS city,
    if(id IS NULL, NULL, observed_at) AS observed_at
FROM repaired
WINDOW arrival AS (PARTITION BY id ORDER BY ingested_at, kafka_topic, kafka_partition, kafka_offset)
