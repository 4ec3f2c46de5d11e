"""Reports on costs, wind and markets."""
