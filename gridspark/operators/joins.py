"""Equi-joins with spreadsheet-style column naming.

``merge`` joins on key columns that may be named differently on each side. A key with the same
name on both sides appears once; differently named keys both stay; any other column present on
both sides gets a suffix (``_x`` for the left, ``_y`` for the right). Renaming happens before the
join, so the plan never holds two columns with one name. Keys match with ``<=>`` (nulls equal)
unless ``null_safe`` is off.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def merge(
    left: DataFrame,
    right: DataFrame,
    left_on: Sequence[str],
    right_on: Sequence[str] | None = None,
    how: str = "inner",
    suffixes: tuple[str, str] = ("_x", "_y"),
    null_safe: bool = True,
) -> DataFrame:
    left_on = list(left_on)
    right_on = list(right_on) if right_on is not None else list(left_on)
    if len(left_on) != len(right_on):
        raise ValueError("left_on and right_on must have the same length")
    shared_keys = {lk for lk, rk in zip(left_on, right_on) if lk == rk}
    clash = (set(left.columns) & set(right.columns)) - shared_keys

    def lname(c: str) -> str:
        return c + suffixes[0] if c in clash else c

    def rname(c: str) -> str:
        return c + suffixes[1] if c in clash else c

    lsel = left.select(*[F.col(_q(c)).alias(lname(c)) for c in left.columns])
    rcols = [c for c in right.columns if c not in shared_keys]
    rtmp = {c: f"__r_{i}" for i, c in enumerate(right_on) if c in shared_keys}
    rsel = right.select(
        *[F.col(_q(c)).alias(rname(c)) for c in rcols],
        *[F.col(_q(c)).alias(t) for c, t in rtmp.items()],
    )
    conds = []
    for lk, rk in zip(left_on, right_on):
        lc = F.col(_q(lname(lk)))
        rc = F.col(_q(rtmp[rk])) if rk in rtmp else F.col(_q(rname(rk)))
        conds.append(lc.eqNullSafe(rc) if null_safe else lc == rc)
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    joined = lsel.join(rsel, cond, how)
    out = [F.col(_q(lname(c))) for c in left.columns] + [F.col(_q(rname(c))) for c in rcols]
    return joined.select(*out)
