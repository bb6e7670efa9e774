"""Prepare a text corpus for language-model training: filter, deduplicate, tokenize and pack.

Nothing else in poolpulse depends on this package.
"""
