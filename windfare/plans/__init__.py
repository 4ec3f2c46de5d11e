"""Batch jobs that write the star schema: landing, loading and maintenance."""
