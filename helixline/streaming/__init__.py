"""Structured Streaming jobs over log events: keyed log documents and removal summaries."""
