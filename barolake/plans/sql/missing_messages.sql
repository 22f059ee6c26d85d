-- What a catch-up appends to Bronze, but for the clock.
SELECT *
FROM $landed_messages
ANTI JOIN bronze_messages USING (kafka_topic, kafka_partition, kafka_offset)
