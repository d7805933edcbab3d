"""Data I/O: source schemas, CSV and Parquet tables, raw deliveries and materialized results."""
