"""Quality rules whose thresholds follow the data of each language and source.

Every document gets a few countable traits (symbols, repeated lines, repeated phrases, word length). Fixed cutoffs suit
one corpus and fail the next, so the limits come from quantile sketches: one KLL sketch per trait, language and source,
which partial aggregation merges on the way. Sources with few documents borrow the merged sketch of their language, and
rare languages that of the whole corpus. A document is kept if no trait lies outside its group's fences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.common import let, read_table, saved, shingles, words

SYMBOLS = "[#*$%&|<>]"
PUNCTUATION = "[!?.,;:]"

#: Trait: (share of spread below the quartiles, above them, least spread). None leaves a side open. The least spread keeps
#: a group whose documents are nearly all alike from rejecting a single stray symbol.
FENCES: dict[str, tuple[float | None, float | None, float]] = {
    "symbol_share": (None, 3.0, 0.015),
    "mark_share": (None, 3.0, 0.03),
    "dup_line_share": (None, 3.0, 0.15),
    "repeat_share": (None, 3.0, 0.065),
    "word_length": (3.0, 3.0, 1.5),
}


def _repeated_words(hashes: Column) -> Column:
    """Words that lie in a 5-word window whose word sequence occurs at least twice in the text.

    Equal windows are neighbours once sorted by hash; each flagged window then adds the words that the flagged window
    before it has not covered yet.
    """

    def count(ordered: Column) -> Column:
        twin = lambda e, k: (F.coalesce(F.get(ordered, k - 1)["h"] == e["h"], F.lit(False))) | (
            F.coalesce(F.get(ordered, k + 1)["h"] == e["h"], F.lit(False))
        )
        starts = F.sort_array(F.transform(F.filter(ordered, twin), lambda e: e["i"]))
        none = F.struct(F.lit(0).alias("n"), F.lit(-5).alias("last"))
        add = lambda acc, i: F.struct((acc["n"] + F.least(F.lit(5), i - acc["last"])).alias("n"), i.alias("last"))
        return F.aggregate(starts, none, add)["n"]

    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(ordered, count))


def document_traits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, lang, source, the counts and the shares that the rules judge.

    A null or blank text has zero words and zero counts; its shares are 0.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    line_keys = F.transform(lines, lambda line: F.xxhash64(line))
    counted = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col("lang"),
        F.col("source"),
        let(
            words(F.col(text_col)),
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.aggregate(w, F.lit(0), lambda total, x: total + F.length(x)).cast("long").alias("word_chars"),
                let(shingles(w, 5), _repeated_words).cast("long").alias("n_repeat_words"),
            ),
        ).alias("w"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(PUNCTUATION)).cast("long").alias("n_marks"),
        let(line_keys, lambda k: F.struct(F.size(k).alias("all"), F.size(F.array_distinct(k)).alias("own"))).alias("l"),
    )
    per = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0)).cast("double")
    return counted.select(
        "doc_id",
        "lang",
        "source",
        "w.n_words",
        "w.word_chars",
        "n_symbols",
        (F.col("l.all") - F.col("l.own")).cast("long").alias("n_dup_lines"),
        "w.n_repeat_words",
        per(F.col("n_symbols"), F.col("w.word_chars")).alias("symbol_share"),
        per(F.col("n_marks"), F.col("w.word_chars")).alias("mark_share"),
        per(F.col("l.all") - F.col("l.own"), F.col("l.all")).alias("dup_line_share"),
        per(F.col("w.n_repeat_words"), F.col("w.n_words")).alias("repeat_share"),
        per(F.col("w.word_chars"), F.col("w.n_words")).alias("word_length"),
    )


def adaptive_limits(traits: DataFrame, min_group: int = 200) -> DataFrame:
    """Lowest and highest accepted value of each trait, per language and source.

    Groups below ``min_group`` documents take the limits of their language, and those of the corpus if the language has
    too few documents as well. The result has a row per language and source, whatever the number of documents.
    """
    names = list(FENCES)
    by_source = saved(
        traits.groupBy("lang", "source").agg(
            F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(c).alias(c) for c in names]
        ),
        "quality-sketches",
    )
    merged = [F.kll_merge_agg_double(c).alias(f"{c}_wide") for c in names]
    by_lang = by_source.groupBy(F.col("lang").alias("l")).agg(F.sum("n").alias("n_wide"), *merged)
    overall = by_source.agg(*[F.kll_merge_agg_double(c).alias(f"{c}_all") for c in names])
    wide = by_source.join(by_lang, F.col("lang").eqNullSafe(F.col("l"))).join(F.broadcast(overall))
    limits = []
    for c, (below, above, least) in FENCES.items():
        sketch = (
            F.when(F.col("n") >= min_group, F.col(c))
            .when(F.col("n_wide") >= min_group, F.col(f"{c}_wide"))
            .otherwise(F.col(f"{c}_all"))
        )
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        spread = F.greatest(high - low, F.lit(least))
        limits.append((low - below * spread if below is not None else F.lit(float("-inf"))).alias(f"{c}_min"))
        limits.append((high + above * spread if above is not None else F.lit(float("inf"))).alias(f"{c}_max"))
    return wide.select(F.col("lang").alias("lang_of"), F.col("source").alias("source_of"), *limits)


def quality_rules(
    docs: DataFrame, min_words: int = 10, max_repeat_percent: int = 20, min_group: int = 200
) -> DataFrame:
    """Judge every document; one row per input row with its counts, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts that are too short or mostly repeat themselves, in any corpus. The others are kept if
    all their traits are within the limits of their language and source. A null language or source is a group of its
    own; repeated rows are judged alike; an empty table gives an empty result.
    """
    traits = saved(document_traits(docs), "quality-traits")
    limits = adaptive_limits(traits, min_group)
    same_group = F.col("lang").eqNullSafe(F.col("lang_of")) & F.col("source").eqNullSafe(F.col("source_of"))
    within = F.lit(True)
    for c in FENCES:
        within = within & F.col(c).between(F.col(f"{c}_min"), F.col(f"{c}_max"))
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    return traits.join(limits, same_group, "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & F.coalesce(within, F.lit(True))).alias("kept"),
        *FENCES,
    )


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The quality rules over every document."""
    return quality_rules(read_table(spark, folder, "documents"))
