"""Mixing sources to target weights by iterative proportional fitting.

A training mix is specified by its margins: so much of each source, of each language, of each topic. Tokens are counted per
combination of the three, and the counts are raked: scaled to the first margin, then the second, then the third, and again
until all three hold. A document is then sampled with the ratio of raked to actual tokens in its combination. Ratios above one
repeat documents, so the mix has as many tokens as the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.llm.common import read_table, saved, words

MARGINS = ("source", "lang", "topic")

#: Topics by what a text mentions; the first that fits counts, all other texts are ``general``.
TOPICS = {"software": "[Ll]icen[sc]e|[Cc]opyright|token|function", "contact": "@|https?://|www[.]"}


def topic_of(text: Column, topics: dict[str, str] = TOPICS) -> Column:
    """The first topic whose pattern occurs in the text; ``general`` otherwise, also for a null text."""
    found = F.lit("general")
    for name, pattern in reversed(topics.items()):
        found = F.when(text.rlike(pattern), name).otherwise(found)
    return found


def with_targets(cells: DataFrame, targets: dict[str, dict[str, float]], smoothing: float) -> DataFrame:
    """``cells`` with ``target_<margin>``: the share of all tokens that the cell's source, language or topic shall have.

    For margins without given targets, the tokens of each combination are raised to ``smoothing`` (1 keeps the actual shares, 0
    makes combinations equal) and summed. Such margins always agree with each other, even where a language has one source
    only. Values that given targets leave out get none of the mix. Shares are scaled to add up to one over the values present.
    """
    for m in MARGINS:
        smoothed = F.when(F.col("tokens") > 0, F.pow("tokens", F.lit(smoothing)))
        sums = cells.groupBy(F.col(m).alias("value")).agg(F.sum(smoothed).alias("smoothed"))
        if m in targets:
            wish = F.create_map(*[F.lit(x) for pair in targets[m].items() for x in pair])
            wished = F.when(F.col("smoothed").isNotNull(), F.try_element_at(wish, F.col("value")))
        else:
            wished = F.col("smoothed")
        shares = sums.select("value", F.coalesce(wished, F.lit(0.0)).alias("wish"))
        whole = shares.agg(F.sum("wish").alias("whole"))
        shares = shares.join(F.broadcast(whole)).select(
            "value", F.coalesce(F.try_divide("wish", "whole"), F.lit(0.0)).alias(f"target_{m}")
        )
        cells = cells.join(shares, F.col(m).eqNullSafe(F.col("value")), "left").drop("value")
    return cells


def rake(cells: DataFrame, tolerance: float = 0.001, max_rounds: int = 60, rounds_per_job: int = 4) -> DataFrame:
    """``cells`` with ``raked``: its share of the mix, such that all margins reach their targets.

    Needs ``tokens`` and ``target_<margin>``. Stops once no margin is further than ``tolerance`` from its target; raises if
    that does not happen, which means that the targets contradict the combinations that exist.
    """
    cells = cells.withColumn("raked", F.col("tokens").cast("double"))
    for _ in range(0, max_rounds, rounds_per_job):
        for _ in range(rounds_per_job):
            for m in MARGINS:
                held = F.sum("raked").over(Window.partitionBy(m))
                scaled = F.try_divide(F.col("raked") * F.col(f"target_{m}"), held)
                cells = cells.withColumn("raked", F.coalesce(scaled, F.lit(0.0)))
        cells = saved(cells, "mixing-cells")
        # The last margin holds exactly after each round, so the others tell how far off the mix is.
        off = [
            cells.groupBy(m).agg(F.abs(F.sum("raked") - F.first(f"target_{m}")).alias("off")).agg(F.max("off").alias("off"))
            for m in MARGINS[:-1]
        ]
        worst = max(x.first()["off"] or 0.0 for x in off)
        if worst <= tolerance:
            return cells
    raise ValueError(f"The target weights can't all be met: a margin is still off by {worst:.4f} after {max_rounds} rounds")


def mix(
    docs: DataFrame,
    targets: dict[str, dict[str, float]] | None = None,
    smoothing: float = 0.7,
    topic: Column | None = None,
    seed: int = 17,
) -> DataFrame:
    """``docs`` with ``mix_topic``, ``mix_tokens``, ``mix_ratio`` and ``mix_copies``, how often the mix takes the row.

    ``mix_ratio`` is the expected number of copies. The draw depends on ``doc_id`` and ``seed`` alone, so a rerun takes the
    same documents and repeated rows share their fate. Null sources, languages and topics are values like any other.
    Documents in combinations without a single token are not taken.
    """
    names = {m: f"mix_{m}" for m in MARGINS}
    marked = docs.withColumns(
        {
            "mix_source": F.col("source"),
            "mix_lang": F.col("lang"),
            "mix_topic": topic if topic is not None else topic_of(F.col("text")),
            "mix_tokens": F.size(words(F.col("text"))).cast("long"),
        }
    )
    by_cell = marked.groupBy(*[F.col(names[m]).alias(m) for m in MARGINS]).agg(F.sum("mix_tokens").alias("tokens"))
    cells = saved(by_cell, "mixing-tokens")
    raked = rake(with_targets(cells, targets or {}, smoothing))
    whole = F.broadcast(cells.agg(F.sum("tokens").alias("whole")))
    ratio = F.coalesce(F.try_divide(F.col("raked") * F.col("whole"), F.col("tokens")), F.lit(0.0))
    ratios = saved(
        raked.join(whole).select(*[F.col(m).alias(f"cell_{m}") for m in MARGINS], ratio.alias("mix_ratio")), "mixing-ratios"
    )
    same = F.lit(True)
    for m in MARGINS:
        same = same & F.col(names[m]).eqNullSafe(F.col(f"cell_{m}"))
    draw = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(2**52)) / F.lit(float(2**52))
    whole_copies = F.floor("mix_ratio")
    extra = (draw < F.col("mix_ratio") - whole_copies).cast("long")
    return (
        marked.join(ratios, same)
        .withColumn("mix_copies", whole_copies + extra)
        .drop("mix_source", "mix_lang", *[f"cell_{m}" for m in MARGINS])
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix with flattened source, language and topic weights takes each document."""
    return mix(read_table(spark, folder, "documents")).select(
        "doc_id",
        "source",
        "lang",
        F.col("mix_topic").alias("topic"),
        F.col("mix_tokens").alias("tokens"),
        F.col("mix_ratio").alias("expected_copies"),
        F.col("mix_copies").alias("copies"),
    )
