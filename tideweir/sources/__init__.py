"""Readers and schemas for files, topics, measurements and word lists."""
