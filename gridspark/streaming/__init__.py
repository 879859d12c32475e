"""Structured Streaming jobs: continuous merges and flattening of landed feeds."""
