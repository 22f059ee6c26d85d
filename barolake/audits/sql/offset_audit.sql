WITH offsets AS (
    SELECT
        kafka_topic,
        kafka_partition,
        kafka_offset,
        count(*) AS copies,
        kafka_offset - 1 - lag(kafka_offset) OVER (
            PARTITION BY kafka_topic, kafka_partition ORDER BY kafka_offset
        ) AS skipped
    FROM bronze_messages
    GROUP BY 1, 2, 3
),
known AS (
    SELECT
        *,
        min(kafka_offset) FILTER (copies > 0) OVER whole AS low,
        max(kafka_offset) FILTER (copies > 0) OVER whole AS high
    FROM offsets
    FULL JOIN (SELECT msg_topic, msg_partition, msg_offset FROM topic_messages)
        AS held (kafka_topic, kafka_partition, kafka_offset)
        USING (kafka_topic, kafka_partition, kafka_offset)
    WINDOW whole AS (PARTITION BY kafka_topic, kafka_partition)
)
SELECT
    kafka_topic,
    kafka_partition,
    low AS first_offset,
    high AS last_offset,
    coalesce(sum(copies), 0)::BIGINT AS landed_rows,
    coalesce(sum(copies - 1), 0)::BIGINT AS repeated_rows,
    coalesce(sum(skipped), 0)::BIGINT AS missing_offsets,
    count(*) FILTER (skipped > 0) AS gaps,
    count(*) FILTER (high IS NULL OR kafka_offset > high) AS pending,
    count(*) FILTER (copies IS NULL AND kafka_offset BETWEEN low AND high) AS recoverable
FROM known
GROUP BY ALL
