"""Incremental jobs over arriving candle files (Structured Streaming)."""
