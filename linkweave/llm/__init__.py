"""Preparing text corpora for language-model training: deduplication, labelling, scoring, tokenising, sharding."""
