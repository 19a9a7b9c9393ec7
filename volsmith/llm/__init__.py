"""Corpus preparation for language-model training: tokens, packing, filters, duplicates."""
