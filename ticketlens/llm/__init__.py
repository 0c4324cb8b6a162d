"""Corpus preparation for language-model training: filters, de-duplication, mixing and tokens."""
