-- Bronze with zoneless UTC times, and each payload as JSON if it is one object.
SELECT
    * REPLACE (
        kafka_timestamp AT TIME ZONE 'UTC' AS kafka_timestamp,
        ingested_at AT TIME ZONE 'UTC' AS ingested_at
    ),
    CASE
        WHEN json_type(TRY_CAST(raw_payload AS JSON)) = 'OBJECT' THEN TRY_CAST(raw_payload AS JSON)
    END AS payload
FROM bronze_messages
