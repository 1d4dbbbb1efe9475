"""Recurring catalog reports: average runtime and the longest renamed movies."""
