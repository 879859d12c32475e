"""Reusable DataFrame operators; each takes and returns a DataFrame and names its columns by argument."""
