"""Preparing text corpora for language-model training: search, filters,
deduplication, formatting, packing, counting, scoring and mixing."""
