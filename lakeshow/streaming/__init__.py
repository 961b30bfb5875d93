"""Structured Streaming jobs over landing directories of Parquet files: bronze ingest,
running counts, hourly windows, latest show state, re-fetch parsing and late-data drop."""
