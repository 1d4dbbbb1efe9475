"""Structured Streaming jobs over the rating feeds. Each can be stopped at any point and resumed."""
