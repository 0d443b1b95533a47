"""Structured Streaming versions of the feedback relation and weekly summaries."""
