"""Readers and writers: vendor files, catalogs, Parquet tables, the index and databases."""
