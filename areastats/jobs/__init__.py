"""Runnable jobs: each takes a Spark session and the folder holding the raw tables
and returns a DataFrame."""
