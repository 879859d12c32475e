"""Current version per key.

Landed feeds hold several versions of a record: early landings, corrections and exact repeats.
``latest_per_key`` keeps, per key, the row with the greatest ordering value. It is an aggregation
(``max_by``) rather than a ranking window, so Spark combines rows on the map side before the
shuffle: a key with millions of landings costs one partial result per task, not one task holding
every landing. With ``tie_break`` on, ties on the ordering value resolve to the greatest full row, so the
result never depends on partitioning or input order.

``distinct_rows`` drops exact repeats the same way (a hash aggregate with a partial stage).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], tie_break: bool = False) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple, columns unchanged.

    Columns may be of any type, nested ones included. Where rows tied on ``order`` are known to
    be identical (the feeds promise this for their landing keys) ``tie_break`` can stay off;
    with it on, the tie goes to the greatest remaining columns (map columns are not compared).
    """
    cols = df.columns
    ordering = list(order)
    if tie_break:
        ordering += [c for c in cols if c not in order and c not in keys and _orderable(df, c)]
    picked = F.max_by(F.struct(*[F.col(_q(c)) for c in cols]), F.struct(*[F.col(_q(c)) for c in ordering]))
    return df.groupBy(*[F.col(_q(k)) for k in keys]).agg(picked.alias("__row")).select(
        *[F.col("__row." + _q(c)).alias(c) for c in cols]
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    return df.dropDuplicates()


def _orderable(df: DataFrame, c: str) -> bool:
    from pyspark.sql import types as T

    def ok(t: T.DataType) -> bool:
        if isinstance(t, T.MapType):
            return False
        if isinstance(t, T.ArrayType):
            return ok(t.elementType)
        if isinstance(t, T.StructType):
            return all(ok(f.dataType) for f in t.fields)
        return True

    return ok(df.schema[c].dataType)

