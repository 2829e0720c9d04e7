"""Structured Streaming jobs: ingest, scoring and label upkeep as data arrives."""
