"""Readers and writers: Parquet tables, JDBC, CSV report folders, versioned tables."""
