SELECT
    event_key, raw_payload, kafka_topic, kafka_partition, kafka_offset, kafka_timestamp,
    ingested_at, reason
FROM $parsed_bronze
WHERE reason IS NOT NULL
