"""Readers and writers: parquet tables, CSV files, raw text lines and text sinks."""
