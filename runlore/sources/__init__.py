"""Readers and writers for Parquet inputs, catalog tables, keyed tables and document folders."""
