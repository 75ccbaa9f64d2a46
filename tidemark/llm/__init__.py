"""Operators for preparing text corpora: near-duplicates, repeated passages, quality, mixing, token files."""
