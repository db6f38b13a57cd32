"""Preparing text corpora for language-model training: deduplication, web archives, quality and
language classifiers, source mixing, licence scans, vector search and sequence packing."""
