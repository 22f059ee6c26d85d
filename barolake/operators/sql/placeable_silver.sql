SELECT * FROM $silver_union WHERE city IS NOT NULL AND observed_at IS NOT NULL
