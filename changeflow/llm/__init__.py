"""Preparing text corpora for language-model training: cleaning, dedup, scans and tokens."""
