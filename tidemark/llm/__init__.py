"""Operators that prepare text for language-model training: scoring, deduplication, cleaning, encoding."""
