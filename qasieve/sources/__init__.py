"""Readers and writers: Parquet tables, XML dump lines, JDBC databases."""
