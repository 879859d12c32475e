"""Declared schemas, readers and sinks for landed feeds."""
