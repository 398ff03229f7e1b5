"""Readers and writers: parquet tables, XML records, delimited text, log files and JDBC."""
