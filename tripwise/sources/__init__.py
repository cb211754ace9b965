"""Data sources and sinks: Parquet tables, CSV files and raw CSV line tables."""
