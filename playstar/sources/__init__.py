"""Readers and writers for JSON feeds, Parquet tables, the warehouse, scratch space and JDBC."""
