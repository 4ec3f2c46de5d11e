"""Readers and writers for input tables, landed JSON, and the star schema in Parquet or a database."""
