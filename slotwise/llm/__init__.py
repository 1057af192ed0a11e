"""Preparing training text: duplicates, quality, languages, tokens and packing."""
