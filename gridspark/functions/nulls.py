"""Filling missing values by column type.

``fill_by_type`` sets a null number to 0, null text to ``'0'`` and a null boolean to false, and
leaves arrays, structs, maps and timestamps alone; it drops no row. ``fill_numeric`` touches
numbers only. Both work on the top-level columns in one ``select``, so they stay inside
whole-stage code generation and keep column names with any characters intact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def fill_by_type(df: DataFrame, numeric: bool = True, text: bool = True, boolean: bool = True) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(_q(f.name))
        t = f.dataType
        if numeric and isinstance(t, T.NumericType):
            c = F.coalesce(c, F.lit(0).cast(t))
        elif text and isinstance(t, T.StringType):
            c = F.coalesce(c, F.lit("0"))
        elif boolean and isinstance(t, T.BooleanType):
            c = F.coalesce(c, F.lit(False))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def fill_numeric(df: DataFrame, nan_too: bool = True) -> DataFrame:
    """Null numbers (and, with ``nan_too``, NaN doubles) become 0; other columns unchanged."""
    cols = []
    for f in df.schema.fields:
        c = F.col(_q(f.name))
        t = f.dataType
        if isinstance(t, T.NumericType):
            if nan_too and isinstance(t, (T.DoubleType, T.FloatType)):
                c = F.when(F.isnan(c), F.lit(0.0).cast(t)).otherwise(c)
            c = F.coalesce(c, F.lit(0).cast(t))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def drop_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Remove rows with a null in any of ``keys`` (for feeds where a record without its key is unusable)."""
    return df.na.drop(how="any", subset=keys)


def null_columns(df: DataFrame) -> Column:
    """The names of a row's null columns, to be kept beside values that are filled later."""
    names = [F.when(F.col(_q(c)).isNull(), F.lit(c)) for c in df.columns]
    return F.array_compact(F.array(*names)).cast("array<string>")


def restore_nulls(df: DataFrame, names: str) -> DataFrame:
    """``df`` with nulls again in the columns that the array in column ``names`` lists, and without that column."""
    kept = [c for c in df.columns if c != names]
    return df.select(*[F.when(~F.array_contains(names, c), F.col(_q(c))).alias(c) for c in kept])
