"""Readers and writers: raw extracts, CSV landing, Parquet layers and catalog tables."""
