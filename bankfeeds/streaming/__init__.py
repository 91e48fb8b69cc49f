"""Structured Streaming jobs over arriving response envelopes."""
