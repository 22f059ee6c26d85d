WITH observations AS (
    SELECT * FROM $placeable_silver WHERE observation_date BETWEEN '2026-09-01' AND '2026-09-03'
)
SELECT * FROM $gold_after_load
