"""Preparation of text corpora for training language models: cleaning, deduplication, packing and search."""
