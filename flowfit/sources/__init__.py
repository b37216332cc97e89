"""Readers and writers: Parquet tables, CSV release files, zip archives."""
