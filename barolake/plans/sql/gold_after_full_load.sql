WITH observations AS $placeable_silver
SELECT * FROM $gold_after_load
