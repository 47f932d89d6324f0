"""Preparing text corpora for language-model training: filters, near-duplicates, repeats, mixing, tokens."""
