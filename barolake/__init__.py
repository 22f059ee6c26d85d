"""A weather data lake on Spark: ingestion, Bronze, Silver and Gold layers, audits and reports."""

__version__ = "0.1.0"
