"""Preparation of text corpora for language-model training: search, counting, filtering, linking, packing."""
