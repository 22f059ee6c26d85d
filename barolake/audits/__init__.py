"""Data quality audits for missing, duplicate, late, stale and anomalous records."""
