"""Operators for preparing language-model training text: deduplication, quality, formatting, scoring, extraction."""
