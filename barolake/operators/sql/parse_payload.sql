SELECT ingested_at, * EXCLUDE (ingested_at, event_key, raw_payload, kafka_timestamp, time_text)
FROM $parsed_bronze
