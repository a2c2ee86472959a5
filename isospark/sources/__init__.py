"""Readers and writers: Parquet tables, raw delivered lines, CSV, generators."""
