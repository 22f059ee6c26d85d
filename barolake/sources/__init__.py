"""Data sources and sinks: Parquet tables, topics, HTTP endpoints and SQL databases."""
