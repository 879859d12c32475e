"""Long-to-wide reshaping into a map column.

A statistic vocabulary (box-score categories, season statistic names) is open-ended and differs by
feed, so wide rows carry a ``MAP<STRING, DOUBLE>`` rather than one column per name: the schema
stays fixed, no discovery job is needed to list the names, and a name that is absent for a row is
simply absent from its map. Values for repeated names are summed.

The reshape is two grouped aggregations: per (keys, name) a partial-then-final sum, then per keys
a ``collect_list`` whose size is bounded by the number of distinct names, never by the number of
input rows. When the input is already hash-partitioned on a prefix of ``keys`` (for example on a
game id after picking current landings), both aggregations reuse that partitioning and run
without a further shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def raise_on_case_clash(df: DataFrame, name: str, what: str = "names") -> None:
    """Raise if two distinct values of column ``name`` differ only in letter case."""
    clash = (
        df.select(F.col(name).alias("n")).where(F.col("n").isNotNull()).distinct()
        .groupBy(F.lower("n").alias("folded")).agg(F.count(F.lit(1)).alias("k"), F.array_sort(F.collect_list("n")).alias("names"))
        .where(F.col("k") > 1).limit(3).collect()
    )
    if clash:
        raise ValueError(f"{what} differ only in case: {[r.names for r in clash]}")


def pivot_to_map(
    df: DataFrame,
    keys: Sequence[str],
    name: str,
    value: Column | str,
    out: str = "stats",
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One row per ``keys`` with ``out`` mapping each non-null ``name`` to the sum of ``value``.

    Rows whose ``name`` is null still produce their key row (with whatever other names it has, or
    an empty map). ``extra`` are further ``min`` aggregates over the input rows (for example the
    smallest of a text column); they are taken per (keys, name) and then combined by ``min``.
    """
    keys = list(keys)
    v = F.col(value) if isinstance(value, str) else value
    per_name = df.groupBy(*keys, F.col(name).alias("__name")).agg(
        F.sum(v).alias("__value"), *extra
    )
    extra_names = [c for c in per_name.columns if c not in keys and c not in ("__name", "__value")]
    entry = F.when(F.col("__name").isNotNull(), F.struct(F.col("__name").alias("key"), F.col("__value").alias("value")))
    entries = F.array_sort(F.collect_list(entry))
    return per_name.groupBy(*keys).agg(
        *[F.min(c).alias(c) for c in extra_names],
        F.map_from_entries(entries).alias(out),
    )
