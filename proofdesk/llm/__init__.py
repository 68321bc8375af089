"""Operators for preparing text corpora: language, licences, duplicates, leaks, mixing, shards."""
