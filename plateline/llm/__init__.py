"""Corpus operators for language-model training data: cleaning, deduplication, mixing, tokenising, scoring."""
