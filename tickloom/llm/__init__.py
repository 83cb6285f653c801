"""Operators that turn raw text into training data: filtering, deduplication, tokenisation and packing.

Nothing else in the library imports this package. See ``README.md`` in this directory for an overview.
"""
