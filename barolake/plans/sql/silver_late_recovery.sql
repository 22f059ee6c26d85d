SELECT * EXCLUDE (source), false AS recovered FROM $silver_union WHERE source = 'live'
UNION ALL
SELECT *, true FROM $batch_dedup ANTI JOIN silver_live USING (event_id)
