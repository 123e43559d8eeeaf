"""Readers and writers: provider files, raw daily deliveries, Parquet tables and the published table."""
