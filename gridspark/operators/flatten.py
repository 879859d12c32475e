"""Flattening nested records.

``flatten_structs`` turns every struct into leaf columns named by their path, leaving arrays in
place; a null struct gives null leaves. ``unnest`` walks a record path of arrays, emitting one row
per element of the deepest array and carrying chosen fields from every level above it. Both are
a single ``select`` (plus one ``explode`` per level), so Spark prunes the nested columns that are
not needed and the whole thing runs in one pipelined stage without a shuffle.

Unnesting uses inner ``explode``: a null or empty array at any level yields no row beneath it.
Names are checked against the schema before anything runs: a path that is not in the schema, or
two output columns with the same name, raise ``ValueError``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Path = str | Sequence[str]


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _ref(parts: Sequence[str]) -> Column:
    return F.col(".".join(_q(p) for p in parts))


def _as_parts(p: Path) -> list[str]:
    return [p] if isinstance(p, str) else list(p)


def _leaves(dtype: T.DataType, prefix: list[str]) -> list[list[str]]:
    if isinstance(dtype, T.StructType):
        out: list[list[str]] = []
        for f in dtype.fields:
            out.extend(_leaves(f.dataType, prefix + [f.name]))
        return out
    return [prefix]


def _raise_on_clash(names: list[str]) -> None:
    seen: set[str] = set()
    dup = sorted({n for n in names if n in seen or seen.add(n)})
    if dup:
        raise ValueError(f"flattened column names collide: {dup}")


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """One column per struct leaf, named by the path joined with ``sep``; other columns kept."""
    cols: list[Column] = []
    names: list[str] = []
    for f in df.schema.fields:
        for leaf in _leaves(f.dataType, [f.name]):
            name = sep.join(leaf)
            names.append(name)
            cols.append(_ref(leaf).alias(name))
    _raise_on_clash(names)
    return df.select(*cols)


def _field(dtype: T.DataType, name: str, where: str) -> T.DataType:
    if not isinstance(dtype, T.StructType) or name not in dtype.fieldNames():
        raise ValueError(f"path {where!r} is not in the schema")
    return dtype[name].dataType


def unnest(
    df: DataFrame,
    record_path: Sequence[str],
    meta: Sequence[Path] = (),
    meta_prefix: str = "",
    carry: Sequence[str] = (),
    sep: str = "_",
) -> DataFrame:
    """One row per element of the array reached through ``record_path``.

    ``record_path`` names arrays from the root down, e.g. ``["teams", "stats"]``. The output has
    the leaf fields of the deepest elements first (struct fields flattened with ``sep``), then
    each ``meta`` path, named by its parts joined with ``sep`` and prefixed with ``meta_prefix``,
    then the ``carry`` root columns under their own names. A meta path may point into any level
    above the deepest: ``["teams", "school"]`` is the school of the enclosing team element.
    """
    if not record_path:
        raise ValueError("record_path must name at least one array")
    schema = df.schema
    # Resolve the element type of each level of the path.
    level_types: list[T.StructType | T.DataType] = []
    dtype: T.DataType = schema
    for i, name in enumerate(record_path):
        dtype = _field(dtype, name, ".".join(record_path[: i + 1]))
        if not isinstance(dtype, T.ArrayType):
            raise ValueError(f"path {'.'.join(record_path[: i + 1])!r} is not an array")
        dtype = dtype.elementType
        level_types.append(dtype)

    # Place each meta path at the level whose element holds it (0 = root row).
    metas: list[tuple[int, list[str], str, T.DataType]] = []
    for m in meta:
        parts = _as_parts(m)
        depth = 0
        while depth < len(record_path) and depth < len(parts) - 1 and parts[depth] == record_path[depth]:
            depth += 1
        rest = parts[depth:]
        holder: T.DataType = schema if depth == 0 else level_types[depth - 1]
        t = holder
        for j, name in enumerate(rest):
            t = _field(t, name, ".".join(parts[: depth + j + 1]))
        if depth == len(record_path):
            raise ValueError(f"meta path {'.'.join(parts)!r} lies inside the records")
        metas.append((depth, rest, meta_prefix + sep.join(parts), t))
    for c in carry:
        _field(schema, c, c)

    leaf_names = [sep.join(leaf) if leaf else record_path[-1] for leaf in _leaves(level_types[-1], [])]
    out_names = leaf_names + [m[2] for m in metas] + list(carry)
    _raise_on_clash(out_names)

    # Level 0: root metas and carried columns, then explode the first array.
    elem = "__elem0"
    carried: list[str] = []
    sel: list[Column] = []
    for depth, rest, name, _ in metas:
        if depth == 0:
            sel.append(_ref(rest).alias(name))
            carried.append(name)
    for c in carry:
        sel.append(F.col(_q(c)).alias(c))
        carried.append(c)
    sel.append(F.explode(_ref([record_path[0]])).alias(elem))
    cur = df.select(*sel)
    for level in range(1, len(record_path)):
        nxt = f"__elem{level}"
        sel = [F.col(_q(c)) for c in carried]
        for depth, rest, name, _ in metas:
            if depth == level:
                sel.append(_ref([elem] + rest).alias(name))
                carried.append(name)
        sel.append(F.explode(_ref([elem, record_path[level]])).alias(nxt))
        cur = cur.select(*sel)
        elem = nxt

    leaf_cols = []
    for leaf, name in zip(_leaves(level_types[-1], []), leaf_names):
        leaf_cols.append(_ref([elem] + leaf).alias(name))
    meta_cols = [F.col(_q(m[2])) for m in metas]
    return cur.select(*leaf_cols, *meta_cols, *[F.col(_q(c)) for c in carry])
