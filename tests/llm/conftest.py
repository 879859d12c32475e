"""Helpers for the tests of the text operators."""

from __future__ import annotations

import random

import pytest

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def make_docs(spark):
    """Documents from ``(doc_id, text)`` or longer rows; language and source default to one value."""

    def make(rows):
        full = [(r[0], r[1], *(r[2:] or ("en", "web")), len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, DOC_SCHEMA)

    return make


@pytest.fixture
def prose():
    """Invented sentences made for the tests: ``prose(seed, n)`` gives ``n`` words, the same for the same seed."""

    def write(seed: int, n: int) -> str:
        rng = random.Random(seed)
        parts = ["ka", "lo", "mi", "ru", "ten", "sa", "vor", "el", "ni", "dra"]
        return " ".join("".join(rng.choices(parts, k=rng.randint(2, 5))) for _ in range(n))

    return write
