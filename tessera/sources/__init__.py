"""Readers and writers: parquet tables, line-oriented text formats and stored table versions."""
