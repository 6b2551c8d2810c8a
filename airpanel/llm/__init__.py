"""Preparation of text corpora for training language models: filters, duplicates, sharding, packing, scoring."""
