"""Structured Streaming jobs.

A watermark bounds Spark's state by dropping late rows. Most jobs here must count every row
regardless of when it arrives, so they store mergeable aggregates in a keyed table instead: each
batch upserts its partial aggregates, and the result does not depend on batch boundaries. Spark's
built-in state store is used where the state is bounded by the number of symbols, or where dropping
late rows is intended.
"""
