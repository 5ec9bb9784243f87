"""Preparing text corpora for language-model training: filters, near-duplicate search, scoring, sharding, encoding."""
