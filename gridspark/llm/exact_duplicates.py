"""Exact duplicates through an index of live texts that takes new documents and takedowns.

The index is a table with one row per live text, dealt to shards by the text's SHA-256. Within a shard the rows form a cuckoo
filter: each text has a short fingerprint in one of two buckets of four slots. Most lookups end there; a fingerprint that is found is
verified against the whole digest of the text behind the slot, so no two texts are ever taken for one. Removing a text empties its
slot. A shard whose buckets overflow gets twice as many, filled again from the digests it stores.

Spark deals the shards to tasks. A shard holds some ten thousand texts whatever the size of the corpus, and a text with very many copies
reaches its shard as one row for each batch of documents, not one for each copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.common import read_table, saved, with_group_facts

#: Texts that a shard should hold.
SHARD_TEXTS = 30_000
BUCKET_SLOTS = 4
#: How often an insertion moves other fingerprints before the buckets count as full.
MAX_MOVES = 200
NO_ID = -(2**63)

CHANGES = "shard int, digest binary, copies long, last_id long, last_row long"
ENTRIES = f"{CHANGES}, buckets int, slot int"


@dataclass
class LiveText:
    """A text in the index, with its number of documents and the last of them by id, then by row."""

    digest: bytes
    copies: int
    last: tuple[int, int]


class CuckooShard:
    """A cuckoo filter that keeps the text behind every fingerprint. The number of buckets is a power of two."""

    def __init__(self, buckets: int = 256):
        self._empty(buckets)
        self._random = Random(1)

    def _empty(self, buckets: int) -> None:
        self.buckets = buckets
        self.prints = [0] * (buckets * BUCKET_SLOTS)
        self.texts: list[LiveText | None] = [None] * (buckets * BUCKET_SLOTS)

    @staticmethod
    def _print(digest: bytes) -> int:
        return int.from_bytes(digest[4:6]) or 1

    def _first_bucket(self, digest: bytes) -> int:
        return int.from_bytes(digest[6:12]) % self.buckets

    def _other_bucket(self, bucket: int, mark: int) -> int:
        """A fingerprint's second bucket; from there it leads back to the first."""
        return bucket ^ (mark * 0x5BD1E995 % self.buckets)

    def _slots(self, digest: bytes) -> list[int]:
        first = self._first_bucket(digest)
        both = {first, self._other_bucket(first, self._print(digest))}
        return [b * BUCKET_SLOTS + k for b in both for k in range(BUCKET_SLOTS)]

    def place(self, slot: int, text: LiveText) -> None:
        self.prints[slot], self.texts[slot] = self._print(text.digest), text

    def find(self, digest: bytes) -> int | None:
        """The slot of a live text."""
        mark = self._print(digest)
        hits = (s for s in self._slots(digest) if self.prints[s] == mark)
        return next((s for s in hits if self.texts[s].digest == digest), None)

    def insert(self, text: LiveText) -> None:
        """Add a text that is not in the index yet."""
        waiting = [text]
        while waiting:
            homeless = self._settled(waiting.pop())
            if homeless:
                waiting += [homeless, *self.live()]
                self._empty(self.buckets * 2)

    def _settled(self, text: LiveText) -> LiveText | None:
        """Place a text, moving others to their second bucket if needed; returns the one that finds no slot, if any."""
        free = next((s for s in self._slots(text.digest) if not self.prints[s]), None)
        bucket = self._first_bucket(text.digest)
        for _ in range(MAX_MOVES):
            if free is not None:
                self.place(free, text)
                return None
            slot = bucket * BUCKET_SLOTS + self._random.randrange(BUCKET_SLOTS)
            moved = self.texts[slot]
            self.place(slot, text)
            text, bucket = moved, self._other_bucket(bucket, self._print(moved.digest))
            free = next((s for s in range(bucket * BUCKET_SLOTS, (bucket + 1) * BUCKET_SLOTS) if not self.prints[s]), None)
        return text

    def remove(self, digest: bytes) -> None:
        """Take a text out; nothing happens if it is not in the index."""
        slot = self.find(digest)
        if slot is not None:
            self.prints[slot], self.texts[slot] = 0, None

    def add_copies(self, digest: bytes, copies: int, last: tuple[int, int]) -> None:
        slot = self.find(digest)
        if slot is None:
            self.insert(LiveText(digest, copies, last))
        else:
            text = self.texts[slot]
            text.copies, text.last = text.copies + copies, max(text.last, last)

    def live(self) -> list[LiveText]:
        return [t for t in self.texts if t is not None]


def _updated_shard(changes: pa.Table, entries: pa.Table) -> pa.Table:
    """The entries of one shard after its changes. Texts to remove (no copies) go before others are added."""
    shard = CuckooShard(entries["buckets"][0].as_py()) if len(entries) else CuckooShard()
    for row in entries.to_pylist():
        shard.place(row["slot"], LiveText(row["digest"], row["copies"], (row["last_id"], row["last_row"])))
    for row in sorted(changes.to_pylist(), key=lambda r: r["copies"] > 0):
        if row["copies"]:
            shard.add_copies(row["digest"], row["copies"], (row["last_id"], row["last_row"]))
        else:
            shard.remove(row["digest"])
    number = (changes if len(changes) else entries)["shard"][0].as_py()
    held = [(slot, t) for slot, t in enumerate(shard.texts) if t is not None]
    columns = {
        "shard": pa.array([number] * len(held), pa.int32()),
        "digest": pa.array([t.digest for _, t in held], pa.binary()),
        "copies": pa.array([t.copies for _, t in held], pa.int64()),
        "last_id": pa.array([t.last[0] for _, t in held], pa.int64()),
        "last_row": pa.array([t.last[1] for _, t in held], pa.int64()),
        "buckets": pa.array([shard.buckets] * len(held), pa.int32()),
        "slot": pa.array([slot for slot, _ in held], pa.int32()),
    }
    return pa.table(columns)


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, the SHA-256 ``digest`` of the text and a ``row`` number, for every document. Null texts count as empty."""
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    return docs.select("doc_id", digest.alias("digest"), F.monotonically_increasing_id().alias("row"))


@dataclass(frozen=True)
class TextIndex:
    """Live texts as a table, and the number of shards they are dealt to, which stays as it was when the index was made."""

    entries: DataFrame
    shards: int

    @staticmethod
    def empty(spark: SparkSession, expected_texts: int) -> TextIndex:
        return TextIndex(spark.createDataFrame([], ENTRIES), 1 + expected_texts // SHARD_TEXTS)

    def _updated(self, changes: DataFrame) -> TextIndex:
        dealt = changes.groupBy("shard").cogroup(self.entries.groupBy("shard"))
        return TextIndex(saved(dealt.applyInArrow(_updated_shard, ENTRIES), "text-index"), self.shards)

    def with_documents(self, digests: DataFrame) -> TextIndex:
        """The index after adding documents, given as ``text_digests`` returns them."""
        shards = self.shards

        def combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found: dict[bytes, list] = {}
                ids = batch["doc_id"].fill_null(NO_ID).to_pylist()
                for digest, last in zip(batch["digest"].to_pylist(), zip(ids, batch["row"].to_pylist())):
                    own = found.setdefault(digest, [0, last])
                    own[0], own[1] = own[0] + 1, max(own[1], last)
                yield pa.record_batch(
                    {
                        "shard": pa.array([int.from_bytes(d[:4]) % shards for d in found], pa.int32()),
                        "digest": pa.array(list(found), pa.binary()),
                        "copies": pa.array([n for n, _ in found.values()], pa.int64()),
                        "last_id": pa.array([last[0] for _, last in found.values()], pa.int64()),
                        "last_row": pa.array([last[1] for _, last in found.values()], pa.int64()),
                    }
                )

        return self._updated(digests.select("doc_id", "digest", "row").mapInArrow(combined, CHANGES))

    def without_texts(self, digests: DataFrame) -> TextIndex:
        """The index after removing the texts with these digests, with all their copies. Added again, such a text is new."""
        shard = F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long") % self.shards
        none = F.lit(0).cast("long")
        gone = digests.select(shard.cast("int").alias("shard"), "digest", none.alias("copies"), none.alias("last_id"), none.alias("last_row"))
        return self._updated(gone.distinct())


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: the document that stays of all with its text (``keep_id``), their number, and whether it is this one.

    Texts are equal when they are identical; null texts count as empty. The largest ``doc_id`` stays. Where several rows have that id, one
    of them stays. Null ids give way to all others; ``keep_id`` is null if a text has no other. Other columns are ignored.
    """
    digests = saved(text_digests(docs), "text-digests")
    rows = digests.count()
    index = TextIndex.empty(docs.sparkSession, rows).with_documents(digests)
    repeated = index.entries.where("copies > 1").select("digest", "copies", "last_id", "last_row")
    grouped = with_group_facts(digests, repeated, "digest", "copies", rows)
    keep_id = F.when(F.col("copies").isNull(), F.col("doc_id")).when(F.col("last_id") != NO_ID, F.col("last_id"))
    return grouped.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        (F.col("copies").isNull() | (F.col("row") == F.col("last_row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which one stays of all that have the same text."""
    return exact_duplicates(read_table(spark, folder, "documents"))
