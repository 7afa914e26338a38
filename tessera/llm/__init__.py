"""Operators that prepare text, web pages and vectors for training language
models: packing, scoring, deduplication, archiving and search."""
