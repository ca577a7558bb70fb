"""Operators for preparing language-model training data: filters, deduplication, packing, search."""
