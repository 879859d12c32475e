"""Product quantisation: vectors compressed to one code byte for each of their parts.

Every part position has a codebook of at most 64 entries, so a set of entries fits in one 64-bit mask. For each dimension the codebook keeps
its coordinates in order, and for each place in that order the mask of all entries before it. The entries within a radius
of a coordinate are then the difference of two such masks, and those within it in all dimensions the AND of these. The
radius is the distance to an entry already known, so the nearest entry is always among the few that are left, and only their distances
are computed.

All values are integers, so results don't depend on how Spark deals the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.common import read_table, saved, with_group_facts

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
#: Scaled components are held within this bound, so that squared distances fit in 64 bits.
LARGEST = 2**27


class Codebook:
    """Entries of one part position, ready for exact nearest-entry search."""

    def __init__(self, entries: np.ndarray):
        if len(entries) > 64:
            raise ValueError(f"A codebook has at most 64 entries, not {len(entries)}")
        self.entries = entries
        self.order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, self.order, axis=0)
        bits = np.left_shift(np.uint64(1), self.order.astype(np.uint64))
        none = np.zeros((1, entries.shape[1]), np.uint64)
        self.before = np.concatenate([none, np.bitwise_or.accumulate(bits, axis=0)])

    def _distance(self, points: np.ndarray, entry: np.ndarray) -> np.ndarray:
        return ((points - self.entries[entry]) ** 2).sum(axis=1)

    def _radius(self, points: np.ndarray) -> np.ndarray:
        """At least the distance to the nearest entry: that to the best of the entries next to each coordinate."""
        best = np.full(len(points), np.iinfo(np.int64).max)
        for k in range(points.shape[1]):
            place = np.searchsorted(self.sorted[:, k], points[:, k]).clip(max=len(self.entries) - 1)
            best = np.minimum(best, self._distance(points, self.order[place, k]))
        return np.sqrt(best).astype(np.int64) + 1

    def candidates(self, points: np.ndarray) -> np.ndarray:
        """For each point the mask of entries that may be nearest; the nearest ones are always among them."""
        radius = self._radius(points)
        masks = np.full(len(points), ~np.uint64(0))
        for k in range(points.shape[1]):
            low = np.searchsorted(self.sorted[:, k], points[:, k] - radius, "left")
            high = np.searchsorted(self.sorted[:, k], points[:, k] + radius, "right")
            masks &= self.before[high, k] & ~self.before[low, k]
        return masks

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point, the first of several equally near, and its squared distance."""
        left = self.candidates(points)
        entry = np.zeros(len(points), np.int64)
        distance = np.full(len(points), np.iinfo(np.int64).max)
        open_rows = np.arange(len(points))
        while len(open_rows):
            lowest = left[open_rows] & (~left[open_rows] + np.uint64(1))
            tried = np.frexp(lowest.astype(np.float64))[1].astype(np.int64) - 1
            found = self._distance(points[open_rows], tried)
            nearer = found < distance[open_rows]
            entry[open_rows[nearer]], distance[open_rows[nearer]] = tried[nearer], found[nearer]
            left[open_rows] ^= lowest
            open_rows = open_rows[left[open_rows] != 0]
        return entry, distance


def _parts(values: pa.Array, width: int) -> np.ndarray:
    """Vectors as an array of rows, parts and positions. Missing components are 0."""
    sizes = values.value_lengths().to_numpy()
    rows = np.zeros((len(sizes), PARTS * width), np.int64)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = values.flatten().to_numpy()
    return rows.reshape(len(sizes), PARTS, width)


def scaled_vectors(vectors: DataFrame, vector: str) -> DataFrame:
    """``vec_id``, ``label`` and the integer components ``scaled`` of every vector that has only finite components."""
    x = F.col(vector).cast("array<double>")

    def finite(v: Column) -> Column:
        return v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))

    def scaled(v: Column) -> Column:
        return F.floor(F.greatest(F.least(v * SCALE, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("int")

    return vectors.where(x.isNotNull() & F.forall(x, finite)).select("vec_id", "label", F.transform(x, scaled).alias("scaled"))


def refined(books: np.ndarray, scaled: DataFrame) -> np.ndarray:
    """Codebooks whose entries are the floored means of the parts nearest to them. Entries that are nearest to none stay."""
    parts, entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [Codebook(b) for b in books]
        totals = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            rows = _parts(batch["scaled"], width)
            for p, search in enumerate(searches):
                entry = p * entries + search.nearest(rows[:, p])[0]
                np.add.at(totals, entry, np.column_stack([rows[:, p], np.ones(len(rows), np.int64)]))
        used = np.flatnonzero(totals[:, -1])
        cells = (used[:, None] * (width + 1) + np.arange(width + 1)).ravel()
        yield pa.record_batch({"cell": pa.array(cells, pa.int64()), "total": pa.array(totals[used].ravel())})

    # One row for each part, entry and position: a size set by the codebooks, not by the vectors.
    total = F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
    found = {r.cell: int(r.total) for r in scaled.select("scaled").mapInArrow(sums, "cell long, total long").groupBy("cell").agg(total).collect()}
    new = books.copy()
    for used in range(parts * entries):
        count = found.get(used * (width + 1) + width)
        if count:
            new[divmod(used, entries)] = [found[used * (width + 1) + k] // count for k in range(width)]
    return new


def vector_codes(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256`` for every vector with finite components only.

    Components are multiplied by 256 and floored, beyond 2^27 held at that bound. The codebooks start as the parts of the 64 smallest ids (of
    rows with the same id, the smaller vector counts first; null ids come last) and are refined twice. ``code`` has two hex digits for
    each of 16 parts and ``error`` is the squared distance to the coded vector, which ``label_error`` sums over a label; null labels
    form one group. Vectors of other lengths than the longest, or not divisible by 16, are filled up with zeros. Without any
    vector the result is empty. Other columns are ignored.
    """
    scaled = saved(scaled_vectors(vectors, vector), "scaled-vectors")
    longest = scaled.agg(F.max(F.size("scaled"))).first()[0]
    width = max(1, -(-(longest or 0) // PARTS))
    first = scaled.orderBy(F.col("vec_id").asc_nulls_last(), "scaled").limit(ENTRIES).select("scaled").toArrow()
    books = _parts(first["scaled"].combine_chunks(), width).transpose(1, 0, 2)
    if first.num_rows:
        for _ in range(ROUNDS):
            books = refined(books, scaled)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [Codebook(b) for b in books]
        for batch in batches:
            rows = _parts(batch["scaled"], width)
            found = [search.nearest(rows[:, p]) for p, search in enumerate(searches)]
            code = [c.tobytes().hex() for c in np.column_stack([entry for entry, _ in found]).astype(np.uint8)]
            error = np.sum([distance for _, distance in found], axis=0)
            yield pa.record_batch([batch["vec_id"], batch["label"], pa.array(code), pa.array(error)], ["vec_id", "label", "code", "error"])

    label = scaled.schema["label"].dataType.simpleString()
    vec_id = scaled.schema["vec_id"].dataType.simpleString()
    codes = saved(scaled.mapInArrow(coded, f"vec_id {vec_id}, label {label}, code string, error long"), "vector-codes")
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("members"))
    by_label = saved(by_label, "label-errors")
    books_hash = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return with_group_facts(codes, by_label, "label", "members", codes.count()).select(
        "vec_id", "code", "error", "label_error", F.lit(books_hash).alias("codebooks_sha256")
    )


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings compressed to 16 bytes each, with the error that this costs."""
    return vector_codes(read_table(spark, folder, "embeddings"))
