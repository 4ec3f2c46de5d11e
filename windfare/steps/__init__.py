"""Standalone transformation steps that return their inputs alongside their outputs.

Use these to trace an unexpected value in the fact table back to its source. They call the same
functions as the load jobs.
"""
