"""Near-duplicate documents by order-aware MinHash and banded alignment.

Plain MinHash treats a text as a bag of phrases, so a shuffled text looks like a copy. Order MinHash keeps, for each of several hash
functions, the *two* smallest phrases and the order in which the text has them. Phrases are five words, labelled with their
occurrence, so repetition counts. Texts that agree in such a pair meet in a bucket.

Buckets can be huge (a third of a crawl may be copies of one page), so their members are not paired with each other but with
two leaders, which another random order picks anew in every bucket. Each pair is then aligned, and connected components of the
confirmed pairs form the groups. Exact copies never enter this: they share one key from the start.

Buckets are compared one hash function after another: first those of a few functions, which link most copies, then the others for pairs that are
in different groups still. So a large group of copies costs few alignments a text.

Leaders settle a bucket of copies, but not one of different documents that share a template. Texts of buckets that still hold
several groups are therefore compared by their rarest phrases: two texts that are similar enough can't differ in all of these, and a
template's phrases are never among the rarest. Every two such texts of different groups that share one are compared, first by marks of a few bytes that
rule out most pairs without missing any, then by alignment.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.common import read_table, saved, text_key
from gridspark.llm.components import connected_components
from gridspark.llm.word_hashes import combined, mixed, text_groups, words_of

SHINGLE = 5
#: Hash functions whose buckets are compared before the others.
FIRST_FUNCTIONS = 3
#: 64-bit numbers in the marks of a text.
MARKS = 8
_SEEDS = np.random.default_rng(77).integers(1, 2**63, 64, dtype=np.uint64)


def labelled_shingles(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per text: hashes of its 5-word phrases in order, distinct because each is mixed with its occurrence number.

    Shorter texts are one phrase; texts without words have none.
    """
    for begin, end in text_groups(texts):
        words = words_of(texts[begin:end])
        runs = words.runs(SHINGLE)
        for i in range(end - begin):
            first, last = words.first[i], words.first[i + 1]
            if last - first < SHINGLE:
                whole = words.hashes[first:last]
                yield combined(whole) if len(whole) else whole
                continue
            phrases = runs[first : last - SHINGLE + 1]
            order = np.argsort(phrases, kind="stable")
            ranked = phrases[order]
            fresh = np.ones(len(ranked), bool)
            fresh[1:] = ranked[1:] != ranked[:-1]
            if not fresh.all():
                begins = np.flatnonzero(fresh)
                occurrence = np.arange(len(ranked)) - np.repeat(begins, np.diff(np.append(begins, len(ranked))))
                phrases = phrases.copy()
                phrases[order] = np.where(occurrence > 0, mixed(ranked + occurrence.astype(np.uint64)), ranked)
            yield phrases


def order_minhash(phrases: np.ndarray, functions: int) -> np.ndarray:
    """For each hash function one value for its two smallest phrases in text order."""
    if not len(phrases):
        return np.empty(0, np.int64)
    ranks = mixed(phrases[None, :] ^ _SEEDS[:functions, None])
    if len(phrases) == 1:
        chosen = np.zeros((functions, 2), int)
    else:
        chosen = np.sort(np.argpartition(ranks, 1, axis=1)[:, :2], axis=1)
    return mixed(mixed(phrases[chosen[:, 0]] + _SEEDS[:functions]) + phrases[chosen[:, 1]]).view(np.int64)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Phrases that an alignment of both texts matches, as a share of all phrases of either; 0 if that is below ``least``.

    A match further from the diagonal than the phrases that may stay unmatched can't belong to a good enough alignment, so
    only matches within that band count.
    """
    shared, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    whole = len(a) + len(b)
    if not len(shared) or len(shared) < least * (whole - len(shared)):
        return 0.0
    band = whole - 2 * least * whole / (1 + least)
    order = np.argsort(at_a)
    path = at_b[order][np.abs(at_a - at_b)[order] <= band]
    matched = len(path)
    if (np.diff(path) < 0).any():
        tails: list[int] = []  # the longest increasing subsequence: phrases matched in the same order
        for place in path.tolist():
            k = bisect_left(tails, place)
            tails[k : k + 1] = [place]
        matched = len(tails)
    similarity = matched / (whole - matched)
    return similarity if similarity >= least else 0.0


def _sketched(functions: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(p), order_minhash(p, functions)) for p in labelled_shingles(batch["text"])]
            sizes, values = pa.array([n for n, _ in found], pa.int64()), pa.array([v for _, v in found], pa.list_(pa.int64()))
            yield pa.record_batch([batch["key"], batch["doc_id"], sizes, values], ["key", "doc_id", "size", "sketch"])

    return sketch


def phrase_marks(phrases: np.ndarray) -> np.ndarray:
    """A bit for each of 512 classes of phrases, set if the text has an odd number of them.

    A phrase that only one of two texts has changes one bit, so their marks never differ in more bits than the texts do in phrases.
    """
    odd = np.bincount((phrases % np.uint64(64 * MARKS)).astype(np.int64), minlength=64 * MARKS) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = list(labelled_shingles(batch["text"]))
        lists = [pa.array(x, pa.list_(pa.int64())) for x in ([p.view(np.int64) for p in found], [phrase_marks(p) for p in found])]
        yield pa.record_batch([batch["key"], batch["group"], *lists], ["key", "group", "phrases", "marks"])


def _aligned(least: float):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(labelled_shingles(batch["text_a"]), labelled_shingles(batch["text_b"]))
            found = pa.array([aligned_similarity(a, b, least) for a, b in pairs], pa.float64())
            yield pa.record_batch([batch["a"], batch["b"], found], ["a", "b", "similarity"])

    return align


def texts_in_shared_buckets(sketches: DataFrame) -> DataFrame:
    """The rows of ``sketches``, one per distinct text, that meet another text in a bucket of any hash function."""
    entries = sketches.select("key", F.posexplode("sketch").alias("part", "bucket"))
    shared = entries.groupBy("part", "bucket").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").drop("texts")
    return sketches.join(entries.join(shared, ["part", "bucket"], "left_semi").select("key").distinct(), "key")


def _pair(key: Column, group: Column, other_key: Column, other_group: Column) -> list[Column]:
    x, y = F.struct(key.alias("key"), group.alias("group")), F.struct(other_key.alias("key"), other_group.alias("group"))
    low, high = F.least(x, y), F.greatest(x, y)
    return [low["key"].alias("a"), high["key"].alias("b"), low["group"].alias("group_a"), high["group"].alias("group_b")]


def candidate_pairs(sketches: DataFrame, groups: DataFrame, least: float, functions: range) -> DataFrame:
    """``a``, ``b``, ``group_a``, ``group_b``: each text with those leaders of its buckets that are in another group, every pair once.

    ``sketches`` has one row per distinct text, with ``key``, ``size`` and ``sketch``; ``groups`` has the ``group`` of each. Only buckets of the
    hash ``functions`` count. A bucket whose texts are all in one group makes no pairs, however many they are. Left out are pairs whose numbers of
    phrases rule out a similarity of ``least``. In buckets of more than three texts some pairs have no leader: ``rare_phrase_pairs`` finds these.
    """
    some = F.slice("sketch", functions.start + 1, len(functions))
    entries = sketches.join(groups, "key").select("key", "group", "size", F.posexplode(some).alias("part", "bucket"))
    order = F.struct(F.xxhash64("key", F.col("part") + functions.start).alias("rank"), "key", "size", "group")
    several = F.min(F.xxhash64("group")) != F.max(F.xxhash64("group"))
    leaders = (
        entries.groupBy("part", "bucket")
        .agg(F.min(order).alias("low"), F.max(order).alias("high"), several.alias("several"))
        .where("several")
        .select("part", "bucket", F.explode(F.array("low", "high")).alias("leader"))
    )
    fits = F.least("size", "leader.size") >= least * F.greatest("size", "leader.size") - 1e-6
    met = entries.alias("e").join(leaders.alias("l"), ["part", "bucket"]).where((F.col("group") != F.col("leader.group")) & fits)
    return met.select(*_pair(F.col("key"), F.col("group"), F.col("leader.key"), F.col("leader.group"))).distinct()


def unsettled_texts(sketches: DataFrame, groups: DataFrame) -> DataFrame:
    """``key`` and ``group`` of the texts in buckets that hold several groups and pairs that no leader is part of."""
    entries = sketches.join(groups, "key").select("key", "group", F.posexplode("sketch").alias("part", "bucket"))
    several = F.min(F.xxhash64("group")) != F.max(F.xxhash64("group"))
    mixed_buckets = entries.groupBy("part", "bucket").agg(several.alias("several"), F.count(F.lit(1)).alias("texts"))
    mixed_buckets = mixed_buckets.where("several and texts > 3").select("part", "bucket")
    return entries.join(mixed_buckets, ["part", "bucket"], "left_semi").select("key", "group").distinct()


def rare_phrase_pairs(texts: DataFrame, least: float) -> DataFrame:
    """``a``, ``b``, ``group_a``, ``group_b``: all pairs of texts from different groups that can have a similarity of ``least``, but for
    those that their marks rule out.

    ``texts`` has ``key``, ``group``, ``phrases`` and ``marks``. Of n phrases, such a text shares at least ``least * n`` with a shorter
    one, and ``2 * least / (1 + least) * n`` with a longer one. So with all phrases in one order, the first few of both texts,
    one more than may differ, have one in common. Phrases of a single group come first, as they link nothing, then rare ones.
    """
    several = F.min(F.xxhash64("group")) != F.max(F.xxhash64("group"))
    known = texts.select("group", F.explode("phrases").alias("phrase")).groupBy("phrase").agg(F.count(F.lit(1)).alias("texts"), several.alias("several"))
    each = texts.select("key", F.explode("phrases").alias("phrase")).join(known.where("several").drop("several"), "phrase")
    ranked = each.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("texts", "phrase"))).alias("ranked"))
    ranked = ranked.join(texts.select("key", "group", "marks", F.size("phrases").alias("size")), "key")

    def first(share: float) -> Column:
        may_differ = F.col("size") - F.ceil(F.col("size") * share - 1e-6)
        return F.greatest(may_differ + 1 - (F.col("size") - F.size("ranked")), F.lit(0)).cast("int")

    own = ["key", "group", "size", "marks"]
    taken = ranked.select(*own, first(2 * least / (1 + least)).alias("few"), F.posexplode(F.slice("ranked", 1, first(least))))
    posts = saved(taken.select(*own, (F.col("pos") < F.col("few")).alias("early"), "col.phrase"), "near-duplicate-phrases")
    # Texts of a phrase's largest group meet only those of other groups, so a group is never paired with itself.
    sizes = posts.groupBy("phrase", "group").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("phrase").agg(F.max_by("group", F.struct("n", "group")).alias("largest"), F.count(F.lit(1)).alias("groups"))
    others = posts.join(largest.where("groups > 1").drop("groups"), "phrase").where("group <> largest")
    x, y = others.alias("x"), posts.alias("y")
    once = F.expr("x.group <> y.group AND (y.group = x.largest OR x.key < y.key)")
    fits = F.expr("if(x.size <= y.size, x.early, y.early)") & (F.least("x.size", "y.size") >= least * F.greatest("x.size", "y.size") - 1e-6)
    differing = sum((F.bit_count(F.col("x.marks")[k].bitwiseXOR(F.col("y.marks")[k])) for k in range(MARKS)), F.lit(0))
    alike = differing <= (F.col("x.size") + F.col("y.size")) * ((1 - least) / (1 + least)) + 1e-6
    met = x.join(y, (F.col("x.phrase") == F.col("y.phrase")) & once & fits & alike)
    return met.select(*_pair(F.col("x.key"), F.col("x.group"), F.col("y.key"), F.col("y.group"))).distinct()


def similar_texts(docs: DataFrame, similarity: float = 0.8, functions: int = 14) -> DataFrame:
    """``key``, ``group``, ``doc_id``: every distinct text, the group it belongs to and the smallest id that has it.

    Keys are digests of the text; a group is named by the smallest key in it.
    """
    texts = docs.select(text_key(F.col("text")).alias("key"), "doc_id", "text").where(F.col("key").isNotNull())
    schema = "key binary, doc_id long, size long, sketch array<long>"
    rows = saved(texts.mapInArrow(_sketched(functions), schema), "near-duplicate-sketches")
    distinct = rows.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("sketch").alias("sketch"))
    shared = saved(texts_in_shared_buckets(distinct), "near-duplicate-shared-buckets")
    involved = shared.select(F.col("key").alias("own_key"), F.col("doc_id").alias("own_id"))
    # Joined by id as well, the copies of a popular text spread over all tasks, and only one of them goes on.
    own = (F.col("key") == F.col("own_key")) & F.col("doc_id").eqNullSafe(F.col("own_id"))
    known = texts.join(involved, own, "left_semi").select("key", "text").dropDuplicates(["key"])
    known = saved(known, "near-duplicate-texts")

    def linked(groups: DataFrame, pairs: DataFrame) -> DataFrame:
        """``groups`` after those are joined that a similar pair links."""
        compared = pairs.join(known.toDF("a", "text_a"), "a").join(known.toDF("b", "text_b"), "b")
        compared = compared.select(F.col("group_a").alias("a"), F.col("group_b").alias("b"), "text_a", "text_b")
        aligned = compared.mapInArrow(_aligned(similarity), "a binary, b binary, similarity double")
        links = saved(aligned.where("similarity > 0").select("a", "b"), "near-duplicate-links")
        joined = connected_components(links).toDF("group", "joined")
        return saved(groups.join(joined, "group", "left").select("key", F.coalesce("joined", "group").alias("group")), "near-duplicate-linked")

    groups = known.select("key", F.col("key").alias("group"))
    first = saved(candidate_pairs(shared, groups, similarity, range(min(FIRST_FUNCTIONS, functions))), "near-duplicate-candidates")
    groups = linked(groups, first)
    if functions > FIRST_FUNCTIONS:
        later = candidate_pairs(shared, groups, similarity, range(FIRST_FUNCTIONS, functions))
        groups = linked(groups, saved(later.join(first, ["a", "b"], "left_anti"), "near-duplicate-candidates"))
    unsettled = unsettled_texts(shared, groups).join(known, "key")
    phrases = unsettled.mapInArrow(_phrases, "key binary, group binary, phrases array<long>, marks array<long>")
    rest = rare_phrase_pairs(saved(phrases, "near-duplicate-unsettled"), similarity)
    groups = linked(groups, saved(rest, "near-duplicate-rest"))
    return distinct.join(groups, "key", "left").select("key", F.coalesce("group", "key").alias("group"), "doc_id")


def near_duplicate_groups(docs: DataFrame, similarity: float = 0.8, functions: int = 14) -> DataFrame:
    """``doc_id``, ``group_id`` and ``group_texts`` per row of ``docs``.

    ``group_id`` is the smallest ``doc_id`` of all documents that are linked, directly or through others, by a similarity of
    ``similarity`` or more; ``group_texts`` counts the different texts among them. Texts of fewer than five words and texts
    without words only match exact copies. A null text is like no other and gets its own id; a null ``doc_id`` takes
    part, but names no group that has another id.
    """
    texts = saved(similar_texts(docs, similarity, functions), "near-duplicate-groups")
    named = texts.groupBy("group").agg(F.min("doc_id").alias("group_id"), F.count(F.lit(1)).alias("group_texts"))
    by_key = texts.select("key", "group").join(named, "group").drop("group")
    rows = docs.select("doc_id", text_key(F.col("text")).alias("key"))
    return rows.join(by_key, "key", "left").select(
        "doc_id",
        F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("group_id")).alias("group_id"),
        F.coalesce("group_texts", F.lit(1)).cast("long").alias("group_texts"),
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the near-duplicate group that it belongs to."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
