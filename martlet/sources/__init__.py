"""Readers and writers: Parquet folders, catalog tables and views, CSV, JDBC."""
