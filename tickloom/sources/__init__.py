"""Data sources and storage: feeds, exported tables and stored tables."""
