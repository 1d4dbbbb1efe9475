"""Data quality checks on the typed tables: row counts, profiles, key integrity and duplicates."""
