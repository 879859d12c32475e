"""The corpus pipeline: from raw documents to a weighted training mix.

Each stage takes the documents that the stage before kept, as Parquet, and its decisions are final: rejected documents are gone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.common import read_table, saved, text_key
from gridspark.llm.contamination import find_contamination
from gridspark.llm.mixing import mix
from gridspark.llm.near_duplicates import similar_texts
from gridspark.llm.quality_classifier import fit_quality_model, is_held_out, quality_score
from gridspark.llm.secrets import with_secrets_masked

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted to the labelled ones, scores 0.7 or more; all, if the labels don't inform it."""
    labels = read_table(spark, sf_dir, "labels").where(~is_held_out(F.col("doc_id")))
    model = fit_quality_model(read_table(spark, sf_dir, "documents"), labels)
    return docs.where(quality_score(model, F.col("text")) >= 0.7) if model.informed else docs


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id among those with the group's first text.

    Documents with a null text are no duplicates of anything and all stay.
    """
    texts = saved(similar_texts(docs), "pipeline-texts")
    last = F.lit(2**63 - 1)
    first = texts.groupBy("group").agg(F.min(F.struct(F.coalesce("doc_id", last), "key")).alias("first")).select("first.key")
    rows = F.struct(*[docs[c] for c in docs.columns])
    own = docs.where(docs["text"].isNotNull()).groupBy(text_key(docs["text"]).alias("key"))
    kept = own.agg(F.min_by(rows, F.coalesce(docs["doc_id"], last)).alias("row")).join(first, "key", "left_semi")
    return kept.select("row.*").unionByName(docs.where(docs["text"].isNull()))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = find_contamination(docs, read_table(spark, sf_dir, "benchmark")).select("doc_key").distinct()
    leaks = saved(leaks, "pipeline-leaks")
    return docs.join(leaks, text_key(docs["text"]) == leaks["doc_key"], "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials that look live replaced by a mark."""
    return with_secrets_masked(docs, owner=F.col("source"), repository=F.col("doc_id"))


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with ``mix_copies``, how often it takes them."""
    return mix(docs).where(F.col("mix_copies") > 0)


STAGES: list[tuple[str, Stage]] = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", mask_secrets),
    ("source mixing", weighted_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
