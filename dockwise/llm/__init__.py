"""Preparing text corpora for language-model training: deduplication, filters, mixing, packing and search."""
