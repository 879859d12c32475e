"""The jobs, each a function of ``(spark, root)`` over the landed tables in folder ``root``."""

import os


def sql_text(name: str) -> str:
    """The DuckDB check SQL stored beside the jobs as ``<name>.sql`` (tables as views by name)."""
    with open(os.path.join(os.path.dirname(__file__), f"{name}.sql")) as f:
        return f.read()
