SELECT *
FROM $placeable_silver
WHERE isfinite(temperature_c) AND temperature_c BETWEEN -100 AND 70
