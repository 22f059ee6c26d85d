WITH instants AS (
    SELECT
        city,
        collected_at,
        max(display_name) AS own_label,
        max([latitude, longitude]) FILTER (isfinite(latitude) AND isfinite(longitude)) AS own_place,
        count(*) AS observations
    FROM $silver_union
    WHERE city IS NOT NULL AND collected_at IS NOT NULL
    GROUP BY ALL
),
filled AS (
    SELECT
        *,
        last_value(own_label IGNORE NULLS) OVER in_order AS label,
        last_value(own_place IGNORE NULLS) OVER in_order AS place
    FROM instants
    WINDOW in_order AS (PARTITION BY city ORDER BY collected_at)
),
marked AS (
    SELECT
        *,
        row_number() OVER in_order = 1
            OR label IS DISTINCT FROM lag(label) OVER in_order
            OR place IS DISTINCT FROM lag(place) OVER in_order AS starts
    FROM filled
    WINDOW in_order AS (PARTITION BY city ORDER BY collected_at)
),
numbered AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY city ORDER BY collected_at) AS number
    FROM marked
)
SELECT
    city,
    number::INTEGER AS version,
    label AS display_name,
    place[1] AS latitude,
    place[2] AS longitude,
    min(collected_at) AS valid_from,
    lead(min(collected_at)) OVER (PARTITION BY city ORDER BY number) AS valid_to,
    sum(observations)::BIGINT AS observations
FROM numbered
GROUP BY city, number, label, place
