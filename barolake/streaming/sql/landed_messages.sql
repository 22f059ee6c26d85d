-- What landing the topic writes to Bronze, but for the clock.
SELECT
    decode(msg_key) AS event_key,
    decode(msg_value) AS raw_payload,
    msg_topic AS kafka_topic,
    msg_partition AS kafka_partition,
    msg_offset AS kafka_offset,
    msg_timestamp AT TIME ZONE 'UTC' AS kafka_timestamp
FROM topic_messages
WHERE msg_topic = 'weather.raw'
