"""Title ratings computed from the vote archive."""
