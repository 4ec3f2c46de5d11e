"""Data quality checks for feed payloads and stored tables."""
