"""Readers and writers for source files, the Parquet data lake, database tables and exports."""
