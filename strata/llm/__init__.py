"""Corpus preparation for language-model training: extraction, filters, deduplication, packing."""
