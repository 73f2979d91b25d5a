"""Corpus preparation for language-model training: filters, de-duplication, packing, archives."""
