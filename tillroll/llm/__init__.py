"""Operators that prepare language-model training data: search, deduplication, filtering, mixing and packing."""
