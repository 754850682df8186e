"""Reusable DataFrame operators: size-checked joins, deduplication, sessionization."""
