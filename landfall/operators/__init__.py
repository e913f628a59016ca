"""Reusable DataFrame operators built from Spark's own joins, windows and aggregates."""
