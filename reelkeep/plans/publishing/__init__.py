"""Catalog publishing and maintenance for the data lake and the database."""
