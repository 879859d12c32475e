"""Column-name cleaning.

``standardize_name`` trims, lower-cases, turns spaces into ``_`` and ``%`` into ``percent``, in
that order. Dots and underscores stay and camelCase is not split, so ``homeGames.ties`` becomes
``homegames.ties`` and ``teamId`` becomes ``teamid``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame


def standardize_name(name: str) -> str:
    return name.strip().lower().replace(" ", "_").replace("%", "percent")


def rename_all(df: DataFrame, fn: Callable[[str], str]) -> DataFrame:
    """Rename every column with ``fn``; two columns ending with one name is an error."""
    new = [fn(c) for c in df.columns]
    _raise_on_clash(new)
    return df.toDF(*new)


def standardize_columns(df: DataFrame) -> DataFrame:
    return rename_all(df, standardize_name)


def prefix_columns(df: DataFrame, prefix: str, exclude: Iterable[str] = ()) -> DataFrame:
    """Prefix every column except those in ``exclude``."""
    skip = set(exclude)
    return rename_all(df, lambda c: c if c in skip else prefix + c)


def drop_strict(df: DataFrame, names: Iterable[str], ignore_missing: Iterable[str] = ()) -> DataFrame:
    """Drop ``names``; a name that is not a column raises unless listed in ``ignore_missing``."""
    names = list(names)
    present = set(df.columns)
    lenient = set(ignore_missing)
    missing = [n for n in names if n not in present and n not in lenient]
    if missing:
        raise KeyError(f"columns not found: {missing}")
    gone = set(names)
    return df.select(*[f"`{c}`" for c in df.columns if c not in gone])


def _raise_on_clash(names: list[str]) -> None:
    seen: set[str] = set()
    dup = sorted({n for n in names if n in seen or seen.add(n)})
    if dup:
        raise ValueError(f"column names collide: {dup}")
