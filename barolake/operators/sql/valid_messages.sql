SELECT * EXCLUDE (reason) FROM $parsed_bronze WHERE reason IS NULL
