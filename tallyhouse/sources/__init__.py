"""Readers and writers: Parquet inputs, CSV snapshots, catalog tables and relational databases."""
