"""Readers and writers for Parquet tables, CSV files, JDBC databases and shared storage."""
