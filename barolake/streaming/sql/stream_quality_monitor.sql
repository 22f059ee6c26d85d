SELECT
    date_trunc('hour', ingested_at) AS ingest_hour,
    kafka_topic,
    kafka_partition,
    count(*) AS messages,
    count(*) FILTER (reason IN ('no_payload', 'not_an_object')) AS malformed,
    count(reason) - malformed AS missing_key,
    count(*) FILTER (
        reason IS NULL AND temperature_c NOT BETWEEN -100 AND 70
    ) AS invalid_temperature,
    messages - count(reason) - invalid_temperature AS clean
FROM $parsed_bronze
GROUP BY 1, 2, 3
