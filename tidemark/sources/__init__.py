"""Readers and writers: CSV with malformed-record modes, JSON, Parquet, JDBC, tables."""
