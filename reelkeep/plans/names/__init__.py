"""Localized title names by market, and title search by name."""
