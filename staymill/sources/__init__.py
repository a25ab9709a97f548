"""Readers and writers for snapshot files, Parquet tables, CSV and the versioned warehouse."""
