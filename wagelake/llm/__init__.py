"""Preparing text for training language models: filtering, deduplication, mixing, formatting and packing."""
