from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridspark.llm.mixing import mix


def corpus(make_docs, prose):
    rows = []
    for k in range(1200):
        source = "hot" if k % 3 else f"s{k % 4}"
        topic = " https://example.com" if k % 5 == 0 else ""
        rows.append((k, prose(k, 5 + k % 40) + topic, ["en", "de", None][k % 7 % 3], source))
    return make_docs(rows)


def shares(mixed, column):
    weighted = mixed.groupBy(column).agg(F.sum(F.col("mix_ratio") * F.col("mix_tokens")).alias("t")).collect()
    whole = sum(r.t for r in weighted)
    return {r[column]: r.t / whole for r in weighted}


def test_margins_reach_their_targets(make_docs, prose):
    docs = corpus(make_docs, prose)
    targets = {"source": {"hot": 0.4, "s0": 0.2, "s1": 0.2, "s2": 0.1, "s3": 0.1}, "topic": {"general": 0.5, "contact": 0.5}}
    mixed = mix(docs, targets, smoothing=0.0).cache()
    assert shares(mixed, "source") == pytest.approx(targets["source"], abs=0.002)
    assert shares(mixed, "mix_topic") == pytest.approx(targets["topic"], abs=0.002)
    assert shares(mixed, "lang") == pytest.approx({"en": 1 / 3, "de": 1 / 3, None: 1 / 3}, abs=0.002)
    # The sample follows the expected number of copies, and the mix is as large as the corpus.
    sums = mixed.agg(F.sum("mix_copies"), F.sum("mix_ratio"), F.sum(F.col("mix_ratio") * F.col("mix_tokens")), F.sum("mix_tokens")).first()
    assert sums[0] == pytest.approx(sums[1], rel=0.1) and sums[2] == pytest.approx(sums[3], rel=0.001)
    assert mixed.count() == docs.count()


def test_same_draw_for_repeated_rows_and_odd_texts(make_docs, prose):
    rows = [(1, prose(1, 20)), (1, prose(1, 20)), (2, None), (3, ""), (None, prose(2, 20), None, None)]
    mixed = mix(make_docs(rows)).collect()
    assert len(mixed) == 5
    assert len({r.mix_copies for r in mixed if r.doc_id == 1}) == 1
    assert mix(make_docs([])).collect() == []


def test_contradictory_targets_are_refused(make_docs):
    docs = make_docs([(1, "a b", "en", "x"), (2, "c d", "de", "y")])
    with pytest.raises(ValueError, match="can't all be met"):
        mix(docs, {"source": {"x": 0.9, "y": 0.1}, "lang": {"en": 0.1, "de": 0.9}}).collect()


def test_languages_that_depend_on_the_source_can_be_mixed(make_docs, prose):
    rows = [(k, prose(k, 20), *[("en", "x"), ("en", "x"), ("en", "y"), ("de", "z")][k % 4]) for k in range(40)]
    mixed = mix(make_docs(rows), smoothing=0.5).cache()
    by_source, by_lang = shares(mixed, "source"), shares(mixed, "lang")
    assert by_lang["de"] == pytest.approx(by_source["z"])
    assert by_source["x"] / by_source["z"] == pytest.approx(2**0.5, rel=0.02)
