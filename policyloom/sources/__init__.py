"""Data sources and sinks: landing zone files, Parquet tables and replayed streams."""
