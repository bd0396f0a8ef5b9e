"""Readers and writers: parquet tables, the article topic, CSV folders, the catalog."""
