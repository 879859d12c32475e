"""Vector codes against a search through all codebook entries."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np

from gridspark.llm.common import read_table
from gridspark.llm.vector_codes import Codebook, vector_codes


def plain_codes(rows):
    """The same codes from every distance to every entry, in Python's whole numbers."""
    kept = [r for r in rows if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)]
    kept.sort(key=lambda r: (r.vec_id is None, r.vec_id, r.embedding))
    vectors = [[math.floor(256 * x) for x in r.embedding] for r in kept]
    width = len(vectors[0]) // 16
    parts = [[v[p * width : (p + 1) * width] for p in range(16)] for v in vectors]
    books = [[v[p] for v in parts[:64]] for p in range(16)]

    def nearest(book, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(2):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for v in parts:
                members[nearest(book, v[p])[1]].append(v[p])
            books[p] = [[sum(c) // len(c) for c in zip(*members[i])] if i in members else e for i, e in enumerate(book)]
    digits = ",".join(str(x) for book in books for entry in book for x in entry)
    found, by_label = [], defaultdict(int)
    for r, v in zip(kept, parts):
        best = [nearest(book, part) for book, part in zip(books, v)]
        found.append((r.vec_id, "".join(f"{i:02x}" for _, i in best), sum(d for d, _ in best), r.label))
        by_label[r.label] += found[-1][2]
    digest = hashlib.sha256(digits.encode()).hexdigest()
    return sorted((i, code, error, by_label[label], digest) for i, code, error, label in found)


def check(vectors):
    assert sorted(tuple(r) for r in vector_codes(vectors).collect()) == plain_codes(vectors.collect())


def test_equals_plain_search(spark, small, odd):
    check(read_table(spark, small, "embeddings"))
    check(read_table(spark, odd, "embeddings"))


def test_masks_hold_all_nearest_entries():
    rng = np.random.default_rng(5)
    for spread in (3, 1000):
        entries, points = rng.integers(-spread, spread, (64, 4)), rng.integers(-2 * spread, 2 * spread, (500, 4))
        book = Codebook(entries)
        distances = ((points[:, None] - entries) ** 2).sum(axis=2)
        entry, distance = book.nearest(points)
        assert (entry == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()
        masks = book.candidates(points)
        tied = distances == distances.min(axis=1, keepdims=True)
        assert all(int(m) >> int(e) & 1 for row, m in zip(tied, masks) for e in np.flatnonzero(row))


def test_odd_vectors(spark):
    schema = "vec_id long, embedding array<double>, label string, scaled int, error int"
    assert vector_codes(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, [0.5] * 20, None, 0, 0), (2, [], "x", 0, 0), (None, [1e300], None, 0, 0), (3, [float("nan")], "x", 0, 0), (4, None, "x", 0, 0), (5, [None], "x", 0, 0)]
    found = {r.vec_id: r for r in vector_codes(spark.createDataFrame(rows, schema)).collect()}
    assert set(found) == {1, 2, None} and all(r.error == 0 for r in found.values())
