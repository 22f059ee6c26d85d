WITH candidates AS $silver_union
SELECT * FROM $preferred_copies
