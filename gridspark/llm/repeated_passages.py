"""Removing passages that repeat across or within documents, down to the word.

A window is a run of 20 words. Every word goes that lies in a window whose word sequence also starts earlier in the corpus. To
compare all windows of a corpus would mean to shuffle more than its text, so windows are narrowed down first. Each window
names its anchor, the nine-word phrase in it with the smallest hash; equal windows have equal anchors, and neighbouring windows mostly
share theirs. Only windows whose anchor occurs at least twice can repeat, and only these are compared.

Copies of whole documents are settled beforehand, by digest: of a text that an earlier document has as well, nothing stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.common import mostly_among, read_table, saved, text_key, with_group_facts
from gridspark.llm.word_hashes import text_groups, words_of

WINDOW = 20
ANCHOR = 9

#: Rows that share an id are told apart by 34 bits of their text's hash, which window positions carry along.
_VARIANT_BITS = 34


def window_anchors(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per text, for each of its windows: its hash, the hash of its anchor, and the word at which the anchor starts."""
    for begin, end in text_groups(texts):
        words = words_of(texts[begin:end])
        phrases, windows = words.runs(ANCHOR), words.runs(WINDOW)
        for i in range(end - begin):
            first, last = words.first[i], words.first[i + 1]
            if last - first < WINDOW:
                yield windows[:0], phrases[:0], np.empty(0, np.int64)
                continue
            own = phrases[first : last - ANCHOR + 1]
            inside = np.lib.stride_tricks.sliding_window_view(own, WINDOW - ANCHOR + 1)
            places = inside.argmin(axis=1) + np.arange(len(inside))
            yield windows[first : last - WINDOW + 1], own[places], places


def _facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of words, digest of the words, and the distinct anchors with a mark on those that the text has twice."""
    for batch in batches:
        counts, digests, anchors, repeated = [], [], [], []
        for text, (_, chosen, places) in zip(batch["text"], window_anchors(batch["text"])):
            words = (text.as_py() or "").encode().split()
            counts.append(len(words))
            digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
            # Neighbouring windows share one anchor without repeating it, so each place counts once.
            found, times = np.unique(chosen[np.unique(places, return_index=True)[1]], return_counts=True)
            anchors.append(found.view(np.int64))
            repeated.append(found[times > 1].view(np.int64))
        columns = [batch["id"], batch["variant"], batch["key"], pa.array(counts, pa.int64()), pa.array(digests, pa.string())]
        lists = [pa.array(x, pa.list_(pa.int64())) for x in (anchors, repeated)]
        yield pa.record_batch([*columns, *lists], ["id", "variant", "key", "n_words", "digest", "anchors", "repeated"])


def _repeatable_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per window whose anchor is in the text's list of recurring anchors."""
    for batch in batches:
        rows = zip(batch["id"].to_pylist(), batch["variant"].to_pylist(), batch["anchors"], window_anchors(batch["text"]))
        hashes, ids, places = [], [], []
        for number, variant, recurring, (windows, anchors, _) in rows:
            starts = np.flatnonzero(np.isin(anchors.view(np.int64), recurring.values.to_numpy()))
            hashes.append(windows[starts].view(np.int64))
            ids.append(np.full(len(starts), number, np.int64))
            places.append((starts << _VARIANT_BITS) + variant)
        if hashes:
            yield pa.record_batch([np.concatenate(x) for x in (hashes, ids, places)], ["window", "id", "place"])


def _without_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the words that the listed windows cover."""
    for batch in batches:
        removed, digests, texts = [], [], []
        for text, starts in zip(batch["text"], batch["starts"]):
            words = (text.as_py() or "").encode().split()
            borders = np.zeros(len(words) + 1, np.int64)
            places = np.unique(starts.values.to_numpy())
            borders[places] += 1
            borders[places + WINDOW] -= 1
            kept = [w for w, covered in zip(words, np.cumsum(borders)) if not covered]
            removed.append(len(words) - len(kept))
            texts.append(b" ".join(kept).decode())
            digests.append(hashlib.sha256(texts[-1].encode()).hexdigest())
        columns = [pa.array(removed, pa.int64()), pa.array(digests, pa.string()), pa.array(texts, pa.string())]
        yield pa.record_batch([batch["id"], batch["variant"], *columns], ["id", "variant", "n_removed", "digest", "kept_text"])


def remove_repeats(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` of the words that stay, joined by spaces.

    With ``with_text``, ``kept_text`` holds these words for the texts that lost some, and is null for the others. Earlier means a smaller
    ``doc_id``, or the same and an earlier start; rows that agree in both are the same place and don't remove each other. A null id
    comes first. Null and blank texts have no words. Texts below 20 words lose none.
    """
    lowest = F.lit(-(2**63)).cast("long")
    texts = docs.select(
        F.coalesce("doc_id", lowest).alias("id"),
        F.xxhash64("text").bitwiseAND(2**_VARIANT_BITS - 1).alias("variant"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    schema = "id long, variant long, key binary, n_words long, digest string, anchors array<long>, repeated array<long>"
    facts = saved(texts.withColumn("key", text_key(F.col("text"))).mapInArrow(_facts, schema), "passage-anchors")
    copied = facts.groupBy("key").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    copied = saved(copied.where("first_id < last_id").drop("last_id"), "passage-copies")
    known = facts.join(copied, "key", "left").withColumn("copy", F.coalesce(F.col("id") > F.col("first_id"), F.lit(False)))

    own = known.where(~F.col("copy"))
    anchors = own.select("id", "variant", F.explode("anchors").alias("anchor"))
    weight = own.select(F.explode("repeated").alias("anchor")).unionByName(anchors.select("anchor"))
    recurring = weight.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    lists = anchors.join(recurring, "anchor").groupBy("id", "variant").agg(F.collect_set("anchor").alias("anchors"))
    lists = saved(lists, "passage-recurring-anchors")

    def with_texts(found: DataFrame) -> DataFrame:
        """Only texts that something was found in are shuffled."""
        return mostly_among(texts, found, ["id", "variant"]).join(found, ["id", "variant"])

    windows = saved(with_texts(lists).mapInArrow(_repeatable_windows, "window long, id long, place long"), "passage-windows")
    start = lambda place: F.shiftright(place, _VARIANT_BITS)
    firsts = (
        windows.groupBy("window")
        .agg(F.min(F.struct("id", "place")).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("window", "n", F.col("first.id").alias("first_id"), start("first.place").alias("first_start"))
    )
    firsts = saved(firsts, "passage-first-places")
    later = (F.col("id") > F.col("first_id")) | (start("place") > F.col("first_start"))
    repeats = (
        with_group_facts(windows, firsts, "window", "n", windows.count())
        .where(later)
        .groupBy("id", F.col("place").bitwiseAND(2**_VARIANT_BITS - 1).alias("variant"))
        .agg(F.collect_list(start("place").cast("int")).alias("starts"))
    )
    repeats = saved(repeats, "passage-repeats")
    schema = "id long, variant long, n_removed long, digest string, kept_text string"
    cut = with_texts(repeats).mapInArrow(_without_windows, schema)
    if not with_text:
        cut = cut.drop("kept_text")
    cut = cut.dropDuplicates(["id", "variant"]).withColumnRenamed("digest", "cut_digest")

    gone = F.col("copy") & (F.col("n_words") >= WINDOW)
    empty = hashlib.sha256(b"").hexdigest()
    columns = [
        F.when(F.col("id") != lowest, F.col("id")).alias("doc_id"),
        "n_words",
        F.when(gone, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(gone, empty).otherwise(F.coalesce("cut_digest", "digest")).alias("kept_sha256"),
    ]
    if with_text:
        columns.append(F.when(gone, "").otherwise(F.col("kept_text")).alias("kept_text"))
    return known.drop("anchors", "repeated").join(cut, ["id", "variant"], "left").select(*columns)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with what is left of it once repeated passages are cut."""
    return remove_repeats(read_table(spark, folder, "documents"))
