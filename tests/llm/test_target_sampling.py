"""Importance resampling against a plain version that hashes whole features."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from gridspark.llm.common import read_table
from gridspark.llm.target_sampling import importance_sample


def buckets(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", lowered)
    return len(words), [crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain_sample(docs, target):
    features = [buckets(d.text) for d in docs]
    s, t = Counter(b for _, f in features for b in f), Counter(b for r in target for b in buckets(r.text)[1])
    all_s, all_t = s.total() + 10_000, t.total() + 10_000
    gain = [math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in range(10_000)]
    out = []
    for d, (n_words, found) in zip(docs, features):
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        own = "" if d.doc_id is None else d.doc_id
        h = int(hashlib.sha256(f"7:{own}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([d.doc_id, len(found), weight, score, None, n_words >= 20])
    long = sorted((r for r in out if r[5]), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, row in enumerate(long[: 25 * len(long) // 100], 1):
        row[4] = rank
    return Counter(tuple(r[:5]) for r in out)


def check(docs, target):
    assert Counter(tuple(r) for r in importance_sample(docs, target).collect()) == plain_sample(docs.collect(), target.collect())


def test_equals_plain_version(spark, small, odd):
    for folder in (small, odd):
        check(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def test_odd_texts(spark, make_docs, prose):
    target = make_docs([(1, prose(1, 50)), (2, None)])
    rows = [(i, prose(i % 7, 30)) for i in range(40)] + [(3, prose(3, 30))] * 5
    rows += [(100, None), (101, ""), (102, "É É ß 9_9 a b İ " * 9), (None, prose(2, 25)), (103, prose(9, 60_000)), (104, "one")]
    docs = make_docs(rows).selectExpr("*", "1 AS row", "2 AS rank", "3 AS score", "4 AS own")
    check(docs, target)
    check(docs, make_docs([]))
    assert importance_sample(make_docs([]), target).count() == 0


def test_draws_resemble_the_target(make_docs, prose):
    """Documents written from the target's words are drawn far more often than others."""
    like, unlike = prose(1, 400).split(), prose(2, 400).split()
    docs = [(i, " ".join((like if i % 4 == 0 else unlike)[i : i + 60])) for i in range(300)]
    drawn = [r.doc_id for r in importance_sample(make_docs(docs), make_docs([(1, " ".join(like * 20))])).where("rank is not null").collect()]
    assert len(drawn) == 75 and sum(i % 4 == 0 for i in drawn) > 60
