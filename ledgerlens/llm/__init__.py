"""Operators for preparing language-model training data: cleaning, deduplication, mixing, tokenising."""
