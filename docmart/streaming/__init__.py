"""Incremental processing with Structured Streaming: keyed loads, marts, counts and validation."""
