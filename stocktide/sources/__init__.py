"""Data sources and sinks: Parquet tables, CSV files, databases and the data lake."""
