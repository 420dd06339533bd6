"""Operators that turn web pages and documents into a training corpus.

This package uses the library's shared helpers, and nothing else in the library depends on it. Each
operator selects only the columns it needs and ignores all others, regardless of their names.
"""
