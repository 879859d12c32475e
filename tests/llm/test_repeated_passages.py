from __future__ import annotations

import hashlib

from gridspark.llm.repeated_passages import remove_repeats


def expected(rows):
    """Every window of every text, compared with every other: what ``remove_repeats`` has to give."""
    lowest = -(2**63)
    texts = [(lowest if i is None else i, (t or "").encode().split()) for i, t in rows]
    first: dict[tuple, tuple[int, int]] = {}
    for i, words in texts:
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            first[window] = min(first.get(window, (i, k)), (i, k))
    out = []
    for i, words in texts:
        covered = set()
        for k in range(len(words) - 19):
            if first[tuple(words[k : k + 20])] < (i, k):
                covered.update(range(k, k + 20))
        kept = b" ".join(w for k, w in enumerate(words) if k not in covered)
        out.append((i, len(words), len(covered), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def result(docs):
    lowest = -(2**63)
    return sorted((lowest if r[0] is None else r[0], *r[1:4]) for r in remove_repeats(docs).collect())


def test_matches_brute_force_on_odd_rows(make_docs, prose):
    shared, tail = prose(1, 30), prose(2, 19)
    rows = [
        (5, f"{prose(3, 40)} {shared} {prose(4, 10)}"),
        (2, f"{shared} {tail}"),
        (9, f"{prose(5, 7)} {shared.replace(' ', '  ')}\n{tail}"),
        (9, f"{prose(5, 7)} {shared.replace(' ', '  ')}\n{tail}"),  # the same row landed twice
        (9, f"{prose(6, 25)} {prose(6, 25)}"),  # another text under the same id, repeating itself
        (11, "word " * 70),
        (12, "word " * 70),
        (13, " ".join(["one", "two", "three"] * 15)),
        (14, prose(7, 19)),
        (15, prose(7, 19)),
        (16, prose(8, 20)),
        (17, prose(8, 20)),
        (18, None),
        (19, ""),
        (20, " \t\n "),
        (None, f"{shared} {prose(9, 5)}"),
        (21, f" {shared}  {tail}"),
    ]
    assert result(make_docs(rows)) == expected(rows)


def test_long_text_and_kept_words(make_docs, prose):
    body = prose(11, 30_000)
    piece = " ".join(body.split()[12_000:12_100])
    rows = [(1, body), (2, f"start {piece} end")]
    found = {r.doc_id: r for r in remove_repeats(make_docs(rows), with_text=True).collect()}
    assert found[1].n_removed == 0 and found[1].kept_text is None
    assert found[2].n_removed == 100 and found[2].kept_text == "start end"


def test_empty_table(make_docs):
    assert remove_repeats(make_docs([])).collect() == []
