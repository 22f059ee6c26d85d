WITH results AS (
    SELECT
        unnest([1, 2, 3, 4, 5]) AS rule_order,
        unnest([
            'total_rows', 'null_event_id', 'null_city', 'null_observed_at', 'invalid_temperature'
        ]) AS rule,
        unnest([
            total_rows, null_event_id, null_city, null_observed_at, invalid_temperature
        ]) AS observed
    FROM $quality_profile
),
judged AS (SELECT *, (rule_order = 1) = (observed > 0) AS passed FROM results)
SELECT
    *,
    rule_order IS NOT DISTINCT FROM min(rule_order) FILTER (NOT passed) OVER () AS first_failure
FROM judged
