"""Operators that prepare text corpora for training: filtering, deduplication, extraction, mixing and archiving."""
