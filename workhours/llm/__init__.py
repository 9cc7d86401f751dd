"""Operators that prepare large text corpora: extraction, deduplication, scoring, encoding and packing."""
