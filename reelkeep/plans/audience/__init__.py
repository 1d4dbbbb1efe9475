"""Audience analytics: audience sizes, fan overlap and voter transitions between titles."""
