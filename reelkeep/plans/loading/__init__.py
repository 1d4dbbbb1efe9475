"""Ingestion and validation of TSV deliveries."""
