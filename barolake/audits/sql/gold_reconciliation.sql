WITH observations AS $placeable_silver
SELECT
    city,
    hour_start::DATE AS observation_date,
    count(*) FILTER (
        fresh.records_count = stored.records_count
        AND fresh.min_temperature_c IS NOT DISTINCT FROM stored.min_temperature_c
        AND fresh.max_temperature_c IS NOT DISTINCT FROM stored.max_temperature_c
    ) AS equal_hours,
    count(fresh.records_count + stored.records_count) - equal_hours AS stale_hours,
    count(*) - count(stored.records_count) AS unloaded_hours,
    count(*) - count(fresh.records_count) AS unbacked_hours
FROM $rollup_of_observations AS fresh
FULL JOIN gold_hours AS stored USING (city, hour_start)
GROUP BY 1, 2
