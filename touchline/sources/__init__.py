"""Data sources and sinks: Parquet tables, fetched files, web sources and databases."""
