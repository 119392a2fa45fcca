"""Readers and writers for Parquet tables, CSV directories, external exports and upsert tables."""
