"""Small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.session import new_run_dir

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = "[ \\t-\\r]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    This cuts the lineage at a table that outlives lost executors, gives Spark its true size (so small tables are
    broadcast and large ones are not), and keeps an expensive result from being computed twice.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text as an array; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` mentions it inside other lambdas."""
    return F.transform(F.array(value), body)[0]


def shingles(tokens: Column, size: int) -> Column:
    """A 64-bit hash of each run of ``size`` consecutive tokens, in order; none if there are fewer tokens."""

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - size)
        runs = F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(size)]))
        return F.when(F.size(hashes) >= size, runs).otherwise(F.array().cast("array<bigint>"))

    return let(F.transform(tokens, lambda w: F.xxhash64(w)), windows)


def text_key(text: Column) -> Column:
    """A 128-bit key that equal texts share; null for a null text."""
    return F.unhex(F.md5(text))


def plain_words(text: Column) -> Column:
    """Lower-case words without punctuation, so that typography does not hide a copied passage."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{M}\\p{N}]+"), "")


def with_group_facts(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """``rows`` with the columns of their group, or nulls where ``groups`` has no row for their ``key``. A null key is a key too.

    ``groups`` has one row per key, with its number of rows in ``size``. Groups of more than a thousandth of the ``total`` rows
    number less than 1,000, however large the input, so those are broadcast. Their rows then pass the join with the other groups without a
    match, dealt to all tasks by a hash of their own.
    """
    facts = [c for c in groups.columns if c != key]
    large = F.col(size) * 1000 > total
    hot = groups.where(large).select(F.col(key).alias("hot_key"), F.struct(*facts).alias("hot"))
    # The places of smaller groups are all 0, told from a column so that they stay part of the join's key.
    others = groups.where(~large).select(F.col(key).alias("other_key"), F.least(F.col(size), F.lit(0)).alias("other_place"), F.struct(*facts).alias("other"))
    found = rows.join(F.broadcast(hot), F.col(key).eqNullSafe(F.col("hot_key")), "left")
    place = F.when(F.col("hot").isNotNull(), F.xxhash64(*rows.columns).bitwiseOR(F.lit(1))).otherwise(0)
    same = F.col(key).eqNullSafe(F.col("other_key")) & (F.col("place_of_row") == F.col("other_place"))
    both = found.withColumn("place_of_row", place.cast("long")).join(others, same, "left")
    return both.select(*rows.columns, *[F.coalesce(F.col("hot")[c], F.col("other")[c]).alias(c) for c in facts])


#: Bits of the filter below: 8 MB, whatever the size of the tables.
FILTER_BITS = 2**26


def mostly_among(rows: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` without most of those whose ``keys`` are not in ``wanted``, to spare them the shuffle of a join that follows.

    The wanted keys are hashed to one bit each of a bitmap of fixed size, which is broadcast. A row stays if its bit is set. All wanted rows stay, and with them
    a share of the others that grows with the number of wanted keys: a tenth at seven million.
    """

    def spot(table: DataFrame) -> Column:
        return F.pmod(F.xxhash64(*[table[k] for k in keys]), F.lit(FILTER_BITS)) + 1

    bucket, position = F.bitmap_bucket_number(spot(wanted)), F.bitmap_bit_position(spot(wanted))
    bits = F.broadcast(wanted.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(position).alias("bitmap")))
    place = F.bitmap_bit_position(spot(rows))
    byte = F.conv(F.hex(F.substring(bits["bitmap"], (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), place % 8)) % 2 == 1
    return rows.join(bits, (F.bitmap_bucket_number(spot(rows)) == bits["bucket"]) & is_set, "left_semi")
