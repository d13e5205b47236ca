"""Readers and writers: Parquet tables, CSV files and scratch space on shared storage."""
