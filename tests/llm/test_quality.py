from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridspark.llm.quality_classifier import fit_quality_model, quality_score
from gridspark.llm.quality_rules import quality_rules

BLANK = r"[\x20\x09-\x0D]+"


def counted(text: str | None) -> tuple[int, ...]:
    """The counts by plain loops."""
    text = text or ""
    words = [w for w in re.split(BLANK, text) if w]
    lines = [line for line in text.split("\n") if re.sub(BLANK, "", line)]
    windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
    repeated = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts_match_plain_loops(make_docs, prose):
    line = prose(1, 12)
    texts = [
        prose(2, 80),
        f"{line}\n{prose(3, 30)}\n{line}\n \n \n{line} #tag <b>",
        "again " * 60,
        "a b c d e f a b c d e g a b c d e",
        "",
        None,
        "été été \U0001f600 | x y",
        "\n\n\t\x0b\x0c\r ",
        prose(4, 20_000),
    ]
    docs = make_docs(list(enumerate(texts)))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = {r[0]: tuple(r[1:]) for r in quality_rules(docs).select("doc_id", *columns).collect()}
    assert found == {i: counted(t) for i, t in enumerate(texts)}


def test_limits_follow_each_source(make_docs, prose):
    """A pipe after each second word is normal for one source and an outlier for the other."""
    table = lambda seed: " | ".join(" ".join(pair) for pair in zip(*[iter(prose(seed, 60).split())] * 2))
    rows = [(k, table(k), "en", "tables") for k in range(60)]
    rows += [(100 + k, prose(100 + k, 60), "en", None) for k in range(60)] + [(999, table(999), "en", None)]
    rows += [(1000, "too short", "en", None), (1001, prose(5, 60), None, "tables")]
    docs = make_docs(rows + [rows[-3]])
    found = quality_rules(docs.withColumn("kept", F.lit("clash")), min_group=50).collect()
    assert len(found) == len(rows) + 1
    dropped = sorted(r.doc_id for r in found if not r.kept)
    assert dropped == [999, 999, 1000]


def test_rules_on_an_empty_table(make_docs):
    assert quality_rules(make_docs([])).collect() == []


def test_classifier_on_held_out_texts(make_docs, prose):
    """Good texts are prose; bad ones, made up for the test, shout, repeat each word or carry symbols."""
    spoil = [
        lambda t: t.upper().replace(" ", "!! "),
        lambda t: " ".join(w for w in t.split() for _ in range(6)),
        lambda t: t.replace(" ", "*** "),
    ]
    text = lambda k: f"{prose(k, 60).capitalize()}. {prose(k + 5000, 30).capitalize()}."
    rows = [(k, spoil[k % 3](text(k)) if k % 4 == 0 else text(k)) for k in range(600)]
    docs = make_docs(rows)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality")).where("doc_id < 400")
    model = fit_quality_model(docs, labels)
    scores = docs.where("doc_id >= 400").select("doc_id", quality_score(model, F.col("text")).alias("score")).collect()
    right = sum((r.score >= 0.7) == (r.doc_id % 4 != 0) for r in scores)
    assert right >= 0.97 * len(scores)
    odd = model.scores(pa.array([None, "", "x", "\n" * 5000]))
    assert ((odd >= 0) & (odd <= 1)).all()


def test_classifier_without_both_labels(make_docs, prose):
    docs = make_docs([(k, prose(k, 20)) for k in range(3)])
    model = fit_quality_model(docs, docs.select("doc_id", F.lit(1).alias("quality")))
    assert not model.informed and model.scores(pa.array(["x", None])).tolist() == pytest.approx([0.8, 0.8])
    none = fit_quality_model(make_docs([]), docs.select("doc_id", F.lit(1).alias("quality")))
    assert none.scores(pa.array(["x"])).tolist() == [0.5]


def test_repeated_rows_of_a_labelled_id_count_once(make_docs, prose):
    """Thousands of landings of one id fit the same model as one."""
    once = [(k, prose(k, 30) if k % 2 else "BAD!! " * (k + 5)) for k in range(60)]
    labels = make_docs(once).select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    texts = pa.array([prose(900, 30), "BAD!! " * 7])
    models = [fit_quality_model(make_docs(rows), labels) for rows in (once, once + once[:1] * 2000)]
    assert models[0].scores(texts).tolist() == models[1].scores(texts).tolist()
