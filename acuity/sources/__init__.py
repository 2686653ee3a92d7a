"""Readers and writers: Parquet tables, CSV files and the run log."""
