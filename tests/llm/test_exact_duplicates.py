"""Exact duplicates against a plain dictionary, and the index under insertion, removal and growth."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

from gridspark.llm.common import read_table
from gridspark.llm.exact_duplicates import CuckooShard, LiveText, TextIndex, exact_duplicates, text_digests


def digest(text) -> bytes:
    return hashlib.sha256(str(text).encode()).digest()


def check_against_dictionary(docs):
    groups = defaultdict(list)
    rows = [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]
    for doc_id, text in rows:
        groups[text].append(doc_id)

    def last(ids):
        return max((i for i in ids if i is not None), default=None)

    expected = [(i, last(groups[t]), len(groups[t]), digest(t).hex()) for i, t in rows]
    found = exact_duplicates(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == Counter(expected)
    kept = [r for r in found if r.kept]
    assert len(kept) == len({r.text_sha256 for r in kept}) == len(groups)
    assert all(r.doc_id == r.keep_id for r in kept)


def test_equals_a_dictionary(spark, make_docs, small, odd):
    check_against_dictionary(read_table(spark, small, "documents"))
    check_against_dictionary(read_table(spark, odd, "documents"))
    made = [(1, "a"), (2, "a"), (2, "a"), (3, None), (4, ""), (None, "a"), (None, "b"), (None, "b"), (5, "a "), (6, "long " * 100_000), (7, "long " * 100_000)]
    check_against_dictionary(make_docs(made + [(i, "copied") for i in range(100, 2100)]))


def test_empty_table_and_extra_columns(spark, make_docs):
    assert exact_duplicates(make_docs([])).count() == 0
    extra = make_docs([(1, "x"), (2, "x")]).selectExpr("*", "1 AS digest", "2 AS copies", "3 AS row", "4 AS group_key")
    assert [(r.doc_id, r.keep_id, r.kept) for r in exact_duplicates(extra).orderBy("doc_id").collect()] == [(1, 2, False), (2, 2, True)]


def test_shard_grows_and_forgets():
    shard = CuckooShard(buckets=2)
    for i in range(5000):
        shard.add_copies(digest(i), 1, (i, 0))
    assert shard.buckets * 4 >= 5000 and len(shard.live()) == 5000
    for i in range(0, 5000, 2):
        shard.remove(digest(i))
    assert all((shard.find(digest(i)) is None) == (i % 2 == 0) for i in range(5000))


def test_equal_fingerprints_are_told_apart():
    shard = CuckooShard()
    one, two = bytes(32), bytes(31) + b"\1"  # same fingerprint and buckets
    shard.insert(LiveText(one, 1, (1, 1)))
    assert shard.find(two) is None
    shard.insert(LiveText(two, 1, (2, 2)))
    shard.remove(one)
    assert shard.find(one) is None and shard.texts[shard.find(two)].last == (2, 2)


def test_index_over_several_batches(spark, make_docs):
    index = TextIndex.empty(spark, 100_000)
    index = index.with_documents(text_digests(make_docs([(i, f"text {i}") for i in range(300)])))
    index = index.without_texts(text_digests(make_docs([(0, f"text {i}") for i in range(100)])))
    index = index.with_documents(text_digests(make_docs([(1000 + i, f"text {i}") for i in range(50, 150)])))
    found = {bytes(r.digest): (r.copies, r.last_id) for r in index.entries.collect()}
    expected = {digest(f"text {i}"): (1, 1000 + i) for i in range(50, 100)}
    expected |= {digest(f"text {i}"): (2, 1000 + i) for i in range(100, 150)}
    expected |= {digest(f"text {i}"): (1, i) for i in range(150, 300)}
    assert found == expected
