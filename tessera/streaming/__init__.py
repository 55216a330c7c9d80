"""Structured Streaming jobs over trip rows arriving as Parquet files."""
