"""Whole jobs: each reads the stored tables below a folder and returns a DataFrame."""
