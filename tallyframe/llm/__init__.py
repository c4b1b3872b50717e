"""Preparing text for training language models: formatting, filtering, deduplication, tokens."""
