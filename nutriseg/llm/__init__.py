"""Preparing text corpora for training language models: tokenising, packing, deduplication, filtering."""
