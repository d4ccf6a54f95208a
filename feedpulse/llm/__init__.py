"""Corpus preparation for language model training: filtering, deduplication, scanning, mixing and tokenization.

Nothing else in the library depends on this subpackage.
"""
