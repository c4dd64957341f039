"""Preparation of language-model training data: cleaning, deduplication, mixing, tokenising, search."""
