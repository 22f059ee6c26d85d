SELECT * FROM $silver_union
