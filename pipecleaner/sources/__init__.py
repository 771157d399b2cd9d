"""Readers and writers: parquet tables, export files on disk, JSON catalogs."""
