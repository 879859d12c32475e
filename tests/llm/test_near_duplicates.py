from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa

from gridspark.llm.components import connected_components
from gridspark.llm.near_duplicates import aligned_similarity, candidate_pairs, labelled_shingles, near_duplicate_groups, phrase_marks, rare_phrase_pairs


def changed(text: str, places: list[int]) -> str:
    words = text.split()
    for k in places:
        words[k] = f"changed{k}"
    return " ".join(words)


def groups(docs):
    return {r.doc_id: (r.group_id, r.group_texts) for r in near_duplicate_groups(docs).collect()}


def test_copies_near_copies_and_strangers(make_docs, prose):
    base = prose(1, 300)
    rows = [
        (10, base),
        (4, changed(base, [50])),
        (7, changed(base, [50, 200])),
        (8, base),
        (20, prose(2, 300)),
        (21, changed(base, list(range(0, 300, 12)))),  # every phrase of twelve words changed: related, not a copy
        (30, "too short"),
        (31, "too short"),
        (32, "too brief"),
        (40, ""),
        (41, None),
        (42, None),
    ]
    found = groups(make_docs(rows))
    assert [found[i] for i in (4, 7, 8, 10)] == [(4, 3)] * 4
    assert found[20] == (20, 1) and found[21] == (21, 1)
    assert found[30] == found[31] == (30, 1) and found[32] == (32, 1)
    assert found[40] == (40, 1) and found[41] == (41, 1) and found[42] == (42, 1)


def test_order_matters(prose):
    first, second = prose(3, 100), prose(4, 100)
    a, b = labelled_shingles(pa.array([f"{first} {second}", f"{second} {first}"]))
    assert aligned_similarity(a, a, 0.8) == 1.0
    assert aligned_similarity(a, b, 0.8) == 0.0


def test_same_links_as_comparing_all_pairs(make_docs, prose):
    rng = np.random.default_rng(5)
    rows = []
    for family in range(12):
        base = prose(100 + family, int(rng.integers(40, 400)))
        for k in range(12):
            places = rng.choice(len(base.split()), int(rng.integers(0, 5)), replace=False).tolist()
            rows.append((family * 100 + k, changed(base, places)))
    texts = dict(rows)
    shingles = {i: {tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for i, t in texts.items()}
    parent = {i: i for i in texts}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in combinations(texts, 2):
        both = len(shingles[a] & shingles[b])
        if both >= 0.8 * (len(shingles[a]) + len(shingles[b]) - both):
            low, high = sorted((top(a), top(b)))
            parent[high] = low
    assert {i: g for i, (g, _) in groups(make_docs(rows)).items()} == {i: top(i) for i in texts}


def test_near_copies_among_documents_of_one_template(make_docs, prose):
    template = prose(7, 164)
    rows = []
    for k in range(0, 400, 2):
        text = f"{template} {prose(1000 + k, 40)}"
        rows += [(k, text), (k + 1, changed(text, [170, 178, 186, 194]))]
    phrases = list(labelled_shingles(pa.array([text for _, text in rows])))
    alike = [(a, b) for a, b in combinations(range(400), 2) if aligned_similarity(phrases[a], phrases[b], 0.8)]
    assert alike == [(k, k + 1) for k in range(0, 400, 2)]
    assert groups(make_docs(rows)) == {k: (k - k % 2, 2) for k in range(400)}


def test_text_like_one_member_of_a_large_group(spark):
    """Every phrase of the text is common in the group, but only one member has most of them."""
    rng = np.random.default_rng(3)
    own = np.arange(1, 101, dtype=np.uint64)
    other = own + np.uint64(100)
    members = [np.concatenate([rng.choice(x, 50, replace=False) for x in (own, other)]) for _ in range(500)]
    texts = [own, np.concatenate([own[:96], other[:4]]), other, *members]
    names = {0: b"text", 2: b"other"}
    rows = [(b"%04d" % i, names.get(i, b"group"), p.tolist(), phrase_marks(p).tolist()) for i, p in enumerate(texts)]
    table = spark.createDataFrame(rows, "key binary, group binary, phrases array<long>, marks array<long>")
    assert (b"0000", b"0001") in [(bytes(r.a), bytes(r.b)) for r in rare_phrase_pairs(table, 0.8).collect()]


def test_marks_never_differ_more_than_the_texts(prose):
    base = prose(13, 700)
    texts = [changed(base, list(range(0, k, 7))) for k in range(0, 700, 50)] + [prose(14, 90), "one two", ""]
    found = [(set(p.tolist()), phrase_marks(p)) for p in labelled_shingles(pa.array(texts))]
    for (a, marks_a), (b, marks_b) in combinations(found, 2):
        assert sum(int(x).bit_count() for x in (marks_a ^ marks_b).view(np.uint64)) <= len(a ^ b)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101), (5, 5)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {k: 0 for k in range(61)} | {100: 100, 101: 100}


def test_empty_table(make_docs):
    assert near_duplicate_groups(make_docs([])).collect() == []


def test_texts_of_one_group_are_not_paired_again(spark):
    """A hundred texts in one bucket: 98 of them pair with both leaders, but once all are in one group, none does."""
    rows = [(b"%03d" % k, 50, [1, 7]) for k in range(100)]
    sketches = spark.createDataFrame(rows, "key binary, size long, sketch array<long>")
    apart, joined = sketches.selectExpr("key", "key AS `group`"), sketches.selectExpr("key", "CAST('000' AS BINARY) AS `group`")
    assert candidate_pairs(sketches, apart, 0.8, range(1)).count() == 2 * 98 + 1
    assert candidate_pairs(sketches, joined, 0.8, range(1, 2)).count() == 0
