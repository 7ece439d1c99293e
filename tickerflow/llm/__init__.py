"""Operators for text corpora: filtering, deduplication, decontamination, tokenising, formatting."""
