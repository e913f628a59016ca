"""Readers of the raw inputs and writers of the star schema tables."""
