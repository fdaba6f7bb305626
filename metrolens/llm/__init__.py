"""Preparing text corpora for language-model training: fingerprints, URL
filters, source mixing, deduplication, search, text classifiers and packing.

Each module holds one operator on DataFrames; ``queries`` applies them to a
folder of tables."""
