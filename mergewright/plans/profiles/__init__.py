"""Normalization, search, matching and deduplication of executive profiles."""
