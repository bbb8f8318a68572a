"""Readers and writers for Parquet tables, CSV exports and map layers on any Hadoop file system."""
