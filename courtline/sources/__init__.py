"""Readers and writers: stored pages, staged files, CSV, Parquet and tables."""
