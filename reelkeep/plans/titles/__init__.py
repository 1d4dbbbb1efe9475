"""Statistics on title attributes: runtimes, genres and years."""
