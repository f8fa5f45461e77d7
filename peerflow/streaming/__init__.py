"""Structured Streaming versions of the write rules."""
