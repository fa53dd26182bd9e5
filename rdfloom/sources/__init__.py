"""Readers and writers: Parquet tables, JDBC tables, JSON text and topic folders."""
