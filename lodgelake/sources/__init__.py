"""Readers and writers: Parquet and CSV files, catalog tables and JDBC databases."""
