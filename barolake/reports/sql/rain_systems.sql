WITH RECURSIVE wet AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY hour_start, city) AS id
    FROM $wet_hours
    SEMI JOIN $city_positions USING (city)
),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM wet AS a
    JOIN $city_distances AS near ON near.city = a.city AND near.distance_km <= 50
    JOIN wet AS b ON b.city = near.neighbour AND abs(epoch(b.hour_start - a.hour_start)) <= 3600
),
-- A system's first row has no linked row before it, so spreading from such rows reaches all.
reached AS (
    SELECT id, id AS origin FROM links GROUP BY id HAVING min(other) = id
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE other > origin
)
SELECT
    min(hour_start) AS first_hour,
    arg_min(city, id) AS first_city,
    max(hour_start) AS last_hour,
    count(DISTINCT city) AS cities,
    count(*) AS city_hours,
    sum(amount) AS total_mm
FROM wet
JOIN (SELECT id, min(origin) AS system FROM reached GROUP BY id) USING (id)
GROUP BY system
