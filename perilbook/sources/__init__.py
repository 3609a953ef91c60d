"""Data sources and storage: input tables, landing zone files and stored tables."""
