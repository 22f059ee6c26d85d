SELECT
    kafka_topic,
    kafka_partition,
    event_key,
    count(*) AS estimated_messages,
    sum(count(*)) OVER (PARTITION BY kafka_topic, kafka_partition)::BIGINT AS partition_messages
FROM bronze_messages
WHERE event_key IS NOT NULL
GROUP BY 1, 2, 3
QUALIFY 20 * estimated_messages >= partition_messages
