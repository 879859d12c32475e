"""Finding benchmark items inside training documents.

A test item of thirty words can hide in a document of twenty thousand, where the similarity of the two sets is close to
zero and ordinary MinHash sees nothing. What matters is containment: the share of the item's shingles that the document
holds. So only the short side is sketched. Each item keeps the shingles that are smallest under a number of hash functions,
and a document that contains the item holds nearly all of these. Items are partitioned by size: small ones need fewer hash
functions, and a document is a candidate only for items that are small enough to fit into it. Candidates are then verified
by exact containment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.common import plain_words, read_table, saved, shingles, text_key

SHINGLE = 5

#: Size partitions of the items: (most shingles, number of hash functions). With containment 0.8 a hash function misses
#: with probability 0.2, so eight miss together with 0.2^8, about two in a million. Items of the first partition
#: keep every shingle.
PARTITIONS = ((8, 0), (64, 8), (2**31 - 1, 12))


def item_shingles(items: DataFrame) -> DataFrame:
    """``item_id``, ``item_shingles`` (distinct): one row per item that has words.

    Items with fewer than five words become one shingle of all their words, which then only matches a document with
    exactly these words.
    """
    tokens = plain_words(F.col("text"))
    return (
        items.select("item_id", tokens.alias("tokens"))
        .where((F.size("tokens") > 0) & F.col("item_id").isNotNull())
        .select("item_id", document_shingles(F.col("tokens")).alias("item_shingles"))
        .distinct()
    )


def document_shingles(tokens: Column) -> Column:
    """Distinct shingles of a word array; a text with fewer than five words is one shingle, an empty one has none."""
    return F.array_distinct(_all_shingles(tokens))


def _all_shingles(tokens: Column) -> Column:
    short = F.when(F.size(tokens) > 0, F.array(F.xxhash64(tokens))).otherwise(F.array().cast("array<bigint>"))
    return F.when(F.size(tokens) >= SHINGLE, shingles(tokens, SHINGLE)).otherwise(short)


def item_sketches(items: DataFrame) -> DataFrame:
    """``shingle``, ``item_id``, ``least``: the sketch of each item; ``least`` is the fewest shingles a match must have."""
    size = F.size("item_shingles")
    chosen = F.col("item_shingles")
    for (low, _), (high, functions) in zip(PARTITIONS, PARTITIONS[1:]):
        smallest = F.transform(
            F.sequence(F.lit(1), F.lit(functions)),
            lambda seed: F.array_min(
                F.transform("item_shingles", lambda s: F.struct(F.xxhash64(s, seed).alias("h"), s.alias("s")))
            )["s"],
        )
        chosen = F.when(size.between(low + 1, high), F.array_distinct(smallest)).otherwise(chosen)
    return items.select(F.explode(chosen).alias("shingle"), "item_id", size.alias("item_size"))


def texts_to_verify(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """``doc_key``, ``item_id``, ``text``: each candidate text once per item, however many documents are copies of it."""
    own = candidates.groupBy(F.col("doc_key").alias("own_key")).agg(F.min("doc_id").alias("own_id"))
    is_own = (F.col("doc_key") == F.col("own_key")) & F.col("doc_id").eqNullSafe(F.col("own_id"))
    keyed = docs.select("doc_id", text_key(F.col("text")).alias("doc_key"), "text")
    texts = keyed.join(own, is_own, "left_semi").select("doc_key", "text").dropDuplicates(["doc_key"])
    return candidates.select("doc_key", "item_id").distinct().join(texts, "doc_key")


def find_contamination(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """Pairs of documents and the items they contain: ``doc_id``, ``item_id``, ``containment`` (0.8 to 1), ``doc_key``.

    ``doc_key`` identifies the text, since several rows may share a ``doc_id``. Null and empty texts contain nothing and
    null or empty items are contained nowhere. Repeated rows give one pair. Items without an id can't be reported and
    are left out.
    """
    known = saved(item_shingles(items), "benchmark-shingles")
    key, tokens = text_key(F.col("text")).alias("doc_key"), plain_words(F.col("text"))
    found = (
        docs.select("doc_id", key, _all_shingles(tokens).alias("all"))
        .select("doc_id", "doc_key", F.size("all").alias("doc_size"), F.explode("all").alias("shingle"))
        .join(item_sketches(known), "shingle")
        .where(F.col("doc_size") >= containment * F.col("item_size"))
        .select("doc_id", "doc_key", "item_id")
        .distinct()
    )
    candidates = saved(found, "contamination-candidates")
    contained = (
        texts_to_verify(docs, candidates)
        .join(known, "item_id")
        .select("doc_key", "item_id", "item_shingles", document_shingles(tokens).alias("doc_shingles"))
        .select("doc_key", "item_id", _share("item_shingles", "doc_shingles").alias("containment"))
        .where(F.col("containment") >= containment)
    )
    return candidates.join(contained, ["doc_key", "item_id"]).select("doc_id", "item_id", "containment", "doc_key")


def _share(part: str, whole: str) -> Column:
    return F.size(F.array_intersect(part, whole)) / F.size(part)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains at least 80 % of a benchmark item, with the item."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "containment")
