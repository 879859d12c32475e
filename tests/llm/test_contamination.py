from __future__ import annotations

import re

from gridspark.llm.contamination import find_contamination, texts_to_verify


def contained(docs, items, least=0.8):
    """Every item compared with every document."""

    def shingles(text):
        words = re.findall(r"\w+", (text or "").lower())
        return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()

    found = set()
    for d, text in docs:
        for i, item in items:
            wanted = shingles(item)
            if i is not None and wanted and len(wanted & shingles(text)) >= least * len(wanted):
                found.add((d, i))
    return found


def test_matches_comparing_all_pairs(spark, make_docs, prose):
    items = [(k, prose(k, 6 + 9 * k)) for k in range(12)]
    words = items[9][1].split()
    items += [(50, "two words"), (51, ""), (52, None), (None, prose(60, 20)), (9, items[9][1])]
    docs = [(100 + k, f"{prose(200 + k, 3000)} {text} {prose(300 + k, 50)}") for k, (_, text) in enumerate(items[:12])]
    docs += [
        (1, items[3][1].upper().replace(" ", ", ")),
        (2, " ".join([*words[:40], "other", *words[41:]])),  # 5 of its phrases changed: still contained
        (3, " ".join(words[: len(words) // 2])),
        (4, None),
        (5, ""),
        (6, "Two words!"),
        (7, f"{prose(60, 20)} and more"),
        (2, prose(999, 30)),  # the same id with a clean text
        (1, items[3][1].upper().replace(" ", ", ")),
    ]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = find_contamination(make_docs(docs), table).collect()
    pairs = [(r.doc_id, r.item_id) for r in found]
    assert set(pairs) == contained(docs, items) and len(pairs) == len(set(pairs))
    assert all(0.8 <= r.containment <= 1 for r in found)


def test_copies_are_verified_once(spark, make_docs, prose):
    text = f"{prose(1, 200)} {prose(2, 30)}"
    docs = make_docs([(k // 2, text) for k in range(40)] + [(None, text), (None, prose(3, 50))])
    items = spark.createDataFrame([(7, prose(2, 30))], "item_id long, text string")
    found = find_contamination(docs, items)
    assert sorted((r.doc_id is None, r.doc_id or 0, r.item_id) for r in found.collect()) == [(False, k, 7) for k in range(20)] + [(True, 0, 7)]
    assert [(r.item_id, r.text) for r in texts_to_verify(docs, found).collect()] == [(7, text)]


def test_empty_tables(spark, make_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(make_docs([(1, "some text")]), none).collect() == []
    assert find_contamination(make_docs([]), none).collect() == []
