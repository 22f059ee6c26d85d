-- The rollup of the including statement's observations, and what upserting each row does.
SELECT fresh.*, if(stored.city IS NULL, 'insert', 'update') AS action
FROM $rollup_of_observations AS fresh
LEFT JOIN gold_hours AS stored USING (city, hour_start)
