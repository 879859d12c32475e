"""Sampling documents that resemble a target: importance resampling over hashed words and word pairs.

A document weighs as much as its features are more common in the target than in the corpus. Adding Gumbel noise to the weights and taking the
highest sums draws documents without replacement, with chances in proportion to their weights.

Texts stay bytes throughout: a table of 256 bytes lower-cases letters and blanks separators, which leaves UTF-8 intact, and
the checksum of a word is the seed from which the checksum of a longer run continues. Tasks count features in counters of a fixed number of buckets,
which Spark adds up.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.llm.common import read_table, saved

BUCKETS = 10_000
LONGEST_RUN = 2
MIN_WORDS = 20
#: ASCII letters and digits and all bytes of other characters make words; the rest separates them.
WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()


def feature_buckets(text: bytes) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the bucket of each run of up to ``LONGEST_RUN`` words."""
    words = text.translate(WORD_BYTES).split()
    runs = list(map(crc32, words))
    found = list(runs)
    for longer in range(1, LONGEST_RUN):
        runs = list(map(crc32, words[longer:], map(crc32, repeat(b" "), runs)))
        found += runs
    return len(words), np.array(found, np.int64) % BUCKETS


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    return (t.as_py() or b"" for t in batch["text"].cast(pa.binary()))


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[int] = Counter()
        for batch in batches:
            for text in _texts(batch):
                counts.update(feature_buckets(text)[1].tolist())
        yield pa.record_batch({"bucket": pa.array(list(counts), pa.int64()), "n": pa.array(list(counts.values()), pa.int64())})

    sums = docs.select("text").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in sums.collect():  # at most one row for each bucket
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket a thousand times the log ratio of its share in the target to that in the corpus, floored; each bucket counts once more than seen."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = ((t + 1.0) * all_corpus / ((c + 1.0) * all_target) for c, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """A thousand times a Gumbel variate that depends on the id and the seed alone, floored."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digits, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def with_ranks(scored: DataFrame, eligible: Column, percent: int) -> DataFrame:
    """``scored`` with the ``rank`` of the ``percent`` of eligible rows that score highest; ties go to the smaller id, null ids last.

    Scores are whole numbers in a range that the logarithm of the corpus size bounds, so a table of how many rows score higher than
    each is small. With it every score is ranked on its own, and no task sorts all rows.
    """
    per_score = scored.where(eligible).groupBy("score").agg(F.count("*").alias("n"))
    higher = F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")
    starts = saved(per_score.select(F.col("score").alias("own"), "n", higher.alias("higher")), "score-counts")
    draws = percent * (starts.agg(F.sum("n")).first()[0] or 0) // 100
    starts = starts.where(F.col("higher") < draws).drop("n")
    placed = scored.join(F.broadcast(starts), eligible & (F.col("score") == F.col("own")), "left")
    order = Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last(), "row")
    rank = F.col("higher") + F.row_number().over(order)
    drawn = placed.where("higher is not null").withColumn("rank", rank)
    drawn = drawn.withColumn("rank", F.when(F.col("rank") <= draws, F.col("rank")))
    return drawn.unionByName(placed.where("higher is null").withColumn("rank", F.lit(None).cast("long"))).drop("own", "higher")


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7) -> DataFrame:
    """Every document's ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``, null for those not drawn.

    ``percent`` of the documents with at least 20 words are drawn. Null texts have no words and weight 0. Rows that repeat an id share its noise
    and are drawn one by one. Only ``doc_id`` and ``text`` of ``docs`` and ``text`` of ``target`` are read.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_features, weight = [], [], []
            for words, buckets in map(feature_buckets, _texts(batch)):
                n_words.append(words)
                n_features.append(len(buckets))
                weight.append(int(gains[buckets].sum()) // max(1, len(buckets)))
            yield pa.record_batch(
                [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_features, pa.int64()), pa.array(weight, pa.int64())],
                ["doc_id", "n_words", "n_features", "weight"],
            )

    weights = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(weighed, "doc_id long, n_words long, n_features long, weight long")
    score = F.col("weight") + gumbel_noise(F.col("doc_id"), seed)
    scored = saved(weights.select("*", score.alias("score"), F.monotonically_increasing_id().alias("row")), "document-weights")
    ranked = with_ranks(scored, F.col("n_words") >= MIN_WORDS, percent)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark texts, with the weight and rank of each."""
    return importance_sample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
