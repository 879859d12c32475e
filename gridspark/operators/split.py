"""A seeded train/test split of exact size that does not depend on partitioning.

Each row gets a 64-bit hash of the seed and its key columns; rows ordered by (hash, key) are
ranked, and the first ``ceil(fraction * n)`` are the test rows. The rank is computed without a
global sort: the top bits of the hash put every row into one of ``2**bits`` ordered buckets, a
count per bucket (a table of at most ``2**bits`` rows, whatever the data size) gives each bucket
its offset, and rows are ranked only within their bucket. The bucket table is broadcast, which is
safe because its size is fixed by ``bits``.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def hash_split(
    df: DataFrame,
    key: Sequence[str],
    fraction: float = 0.2,
    seed: int = 42,
    out: str = "split",
    bits: int = 10,
) -> DataFrame:
    """Adds ``out``: ``'test'`` for exactly ``ceil(fraction * n)`` rows, ``'train'`` for the rest."""
    key_cols = [F.col(_q(k)) for k in key]
    h = F.xxhash64(F.lit(seed), *key_cols)
    with_h = df.withColumn("__h", h).withColumn("__b", F.shiftrightunsigned(F.col("__h"), 64 - bits))
    counts = with_h.groupBy("__b").agg(F.count(F.lit(1)).alias("__n"))
    ordered = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "__b",
        F.coalesce(F.sum("__n").over(ordered), F.lit(0)).alias("__offset"),
        F.sum("__n").over(Window.partitionBy()).alias("__total"),
    )
    in_bucket = Window.partitionBy("__b").orderBy("__h", *key_cols)
    ranked = with_h.join(F.broadcast(offsets), "__b").withColumn("__rank", F.col("__offset") + F.row_number().over(in_bucket))
    # Exact decimal arithmetic: ceil(0.2 * 35) is 7, not the 8 a binary float would give.
    n_test = F.ceil(F.col("__total") * F.lit(Decimal(str(fraction))))
    return ranked.withColumn(out, F.when(F.col("__rank") <= n_test, F.lit("test")).otherwise(F.lit("train"))).drop(
        "__h", "__b", "__offset", "__total", "__rank"
    )
