"""Readers, writers and record codecs."""
