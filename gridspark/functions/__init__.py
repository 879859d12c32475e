"""Column-level helpers: number parsing, null filling, name cleaning and JSON checks."""
