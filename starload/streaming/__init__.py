"""Incremental loads on Structured Streaming, each resumable from its checkpoint."""
