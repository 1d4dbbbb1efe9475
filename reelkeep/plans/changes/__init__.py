"""Detect and persist changes between full-snapshot deliveries, which have no timestamps."""
