"""Corpus preprocessing for language model training: filtering, deduplication, scoring and tokenization."""
