"""Reading numbers sent as text.

Statistic values arrive as text that mixes counts (``350``), decimals (``6.4``, ``-0.8``),
exponents (``1e3``), pairs (``5-13``), clock times (``31:12``) and junk (``""``, ``--``, ``n/a``).
A value counts as a number only when, after trimming, it is a plain decimal with an optional sign,
point and exponent. ``try_cast`` alone would also accept ``NaN``, ``Infinity`` and Java suffixes
such as ``1d``, so the pattern guards it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits with an optional point (or a leading point), optional
# exponent. ``\z`` anchors at the very end, so a trailing line break is not accepted.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(c: Column | str) -> Column:
    """True when the trimmed text is a plain decimal number; false for junk; null for null."""
    return F.trim(_col(c)).rlike(NUMBER_PATTERN)


def parse_number(c: Column | str) -> Column:
    """The text read as a double; junk and null give 0.0."""
    t = F.trim(_col(c))
    return F.coalesce(F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double")), F.lit(0.0))


def nan_to_null(c: Column | str) -> Column:
    """Doubles: NaN becomes null so that aggregates and comparisons treat it as missing."""
    x = _col(c)
    return F.when(~F.isnan(x), x)
