"""Structured Streaming support for operators: micro-batches, state, deduplication and late data."""
