"""The flatten job: landed weekly feeds to filled, flat tables written as CSV per season and week.

Each weekly dataset has a flattening method. ``default`` turns nested objects into path-named
columns and keeps one row per landed record; the box-score and poll feeds are unnested to one row
per deepest element (team statistic, athlete statistic, poll entry) carrying the fields of the
levels above. Every null is then filled by type (numbers 0, text ``'0'``, booleans false). Rows
are never deduplicated here: every landing, repeat and late row is flattened as it is.

One Spark job per dataset covers all of its seasons and weeks; the output folder has one
sub-folder, and one headed CSV file, gzipped, per (season, week).
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridspark.functions.nulls import fill_by_type, null_columns
from gridspark.operators.flatten import flatten_structs, unnest
from gridspark.session import new_run_dir
from gridspark.sources.csv import csv_schema, read_csv, restore_types, write_csv
from gridspark.sources.tables import read_table


@dataclass(frozen=True)
class WeeklyDataset:
    """A weekly feed: its storage folder, API endpoint, flattening method and partition columns."""

    folder: str
    endpoint: str
    method: str
    partition_by: tuple[str, str] = ("season", "week")


# The weekly feeds as (folder, endpoint, flattening method).
WEEKLY_DATASETS = (
    WeeklyDataset("games", "games", "default"),
    WeeklyDataset("team_stats", "games/teams", "team_stats"),
    WeeklyDataset("player_stats", "games/players", "player_stats"),
    WeeklyDataset("rankings", "rankings", "rankings"),
    WeeklyDataset("advanced_stats", "stats/game/advanced", "default"),
    WeeklyDataset("drives", "drives", "default"),
    WeeklyDataset("recruiting_teams", "recruiting/teams", "default", ("year", "week")),
)
BY_FOLDER = {d.folder: d for d in WEEKLY_DATASETS}

ROW_CARRY = ("season", "week", "fetched_at")


def flatten(df: DataFrame, method: str) -> DataFrame:
    """Flatten a landed weekly feed by ``method``; an unknown method means ``default``."""
    if method == "team_stats":
        return unnest(
            df, ["teams", "stats"],
            meta=["id", ["teams", "schoolId"], ["teams", "school"], ["teams", "conference"], ["teams", "homeAway"], ["teams", "points"]],
            carry=ROW_CARRY,
        )
    if method == "player_stats":
        return unnest(
            df, ["teams", "categories", "types", "athletes"],
            meta=[
                "id", ["teams", "school"], ["teams", "conference"], ["teams", "homeAway"], ["teams", "points"],
                ["teams", "categories", "name"], ["teams", "categories", "types", "name"],
            ],
            meta_prefix="meta_",
            carry=ROW_CARRY,
        )
    if method == "rankings":
        return unnest(
            df, ["polls", "ranks"],
            meta=["season", "seasonType", "week", ["polls", "poll"]],
            carry=("division", "fetched_at"),
        )
    return flatten_structs(df)


def flatten_and_fill(df: DataFrame, method: str, nulls: str | None = None) -> DataFrame:
    """Flat rows without nulls. With ``nulls`` a column of that name lists the columns that were null, so that a game not yet played
    differs from one that ended 0:0.
    """
    flat = flatten(df, method)
    return fill_by_type(flat.withColumn(nulls, null_columns(flat)) if nulls else flat)


def flattened_rows_per_record(method: str):
    """Rows the flatten job emits for one landed record, as a column expression (no explode)."""
    def n(arr):
        return F.when(arr.isNull(), 0).otherwise(F.size(arr))

    def total(arr, per):
        return F.aggregate(F.coalesce(arr, F.array()), F.lit(0).cast("bigint"), lambda acc, x: acc + per(x))

    if method == "team_stats":
        return total(F.col("teams"), lambda t: n(t["stats"]))
    if method == "player_stats":
        return total(F.col("teams"), lambda t: total(t["categories"], lambda c: total(c["types"], lambda ty: n(ty["athletes"]))))
    if method == "rankings":
        return total(F.col("polls"), lambda p: n(p["ranks"]))
    return F.lit(1).cast("bigint")


def by_week(raw: DataFrame, dataset: WeeklyDataset) -> DataFrame:
    """Landed records with those of a season and week in one partition, so that their many flat rows need no shuffle."""
    return raw.repartition(*[F.coalesce(c, F.lit(0)) for c in dataset.partition_by])  # nulls are filled with 0 later


def run_flatten(
    spark: SparkSession, raw: DataFrame, dataset: WeeklyDataset, out_root: str, nulls: str | None = None
) -> tuple[DataFrame, dict]:
    """Flatten ``raw``, write it under ``out_root/flattened/<folder>``, and return it with row counts.

    ``nulls`` is explained at ``flatten_and_fill``.

    The counts of records read and rows flattened are gathered while the write runs (one pass)
    and stored beside the output as ``_row_counts``.
    """
    tag = uuid.uuid4().hex[:8]
    read_obs = Observation(f"read_{dataset.folder}_{tag}")
    flat_obs = Observation(f"flat_{dataset.folder}_{tag}")
    observed = raw.observe(read_obs, F.count(F.lit(1)).alias("records_read"))
    flat = flatten_and_fill(by_week(observed, dataset), dataset.method, nulls).observe(flat_obs, F.count(F.lit(1)).alias("rows_flattened"))
    path = os.path.join(out_root, "flattened", dataset.folder)
    write_csv(flat, path, dataset.partition_by, placed=True, compression="gzip")
    if spark.read.text(path).isEmpty():
        # Spark drops a plan that turns out to give no rows, and its observations with it.
        counts = {"dataset": dataset.folder, "records_read": raw.count(), "rows_flattened": 0}
    else:
        counts = {"dataset": dataset.folder, **read_obs.get, **flat_obs.get}
    spark.createDataFrame([counts]).coalesce(1).write.mode("overwrite").json(os.path.join(path, "_row_counts"))
    return flatten_and_fill(raw, dataset.method, nulls), counts


def read_flattened(spark: SparkSession, out_root: str, folder: str, schema) -> DataFrame:
    """Read a flattened folder back by header name, nested columns restored from JSON text."""
    d = BY_FOLDER[folder]
    path = os.path.join(out_root, "flattened", folder)
    files = [f for f in schema.fields if f.name not in d.partition_by] + [schema[c] for c in d.partition_by]
    from pyspark.sql import types as T

    text = read_csv(spark, path, csv_schema(T.StructType(files)), d.partition_by)
    return restore_types(text, schema)


def _job(folder: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        d = BY_FOLDER[folder]
        out, _ = run_flatten(spark, read_table(spark, root, folder), d, new_run_dir(spark, f"flatten_{folder}"))
        return out

    return job


def flatten_games(spark: SparkSession, root: str) -> DataFrame:
    """Landed game records, one row each, venue as path-named columns, filled; written per season and week."""
    return _job("games")(spark, root)


def flatten_team_stats(spark: SparkSession, root: str) -> DataFrame:
    """Team box scores unnested to one row per landing, team and statistic; written per season and week."""
    return _job("team_stats")(spark, root)


def flatten_player_stats(spark: SparkSession, root: str) -> DataFrame:
    """Player box scores unnested four levels to one row per athlete statistic; written per season and week."""
    return _job("player_stats")(spark, root)


def flatten_rankings(spark: SparkSession, root: str) -> DataFrame:
    """Poll releases unnested to one row per poll entry; written per season and week."""
    return _job("rankings")(spark, root)


def flatten_drives(spark: SparkSession, root: str) -> DataFrame:
    """Drive records, one row each, clock structs as path-named columns, filled; written per season and week."""
    return _job("drives")(spark, root)


def flatten_recruiting_teams(spark: SparkSession, root: str) -> DataFrame:
    """Weekly recruiting-ranking landings, filled; written per year and week."""
    return _job("recruiting_teams")(spark, root)


def flatten_advanced_stats(spark: SparkSession, root: str) -> DataFrame:
    """Advanced game statistics, one row per game and team, both sides' figures as path-named columns, filled."""
    return _job("advanced_stats")(spark, root)


AUDITED = ("games", "team_stats", "player_stats", "rankings", "drives", "recruiting_teams")


def flatten_row_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per weekly dataset and (season, week): records read, rows after flattening, rows after filling."""
    parts = []
    for folder in AUDITED:
        d = BY_FOLDER[folder]
        raw = read_table(spark, root, folder)
        season, week = d.partition_by
        per = raw.select(
            F.col(season).alias("season"), F.col(week).alias("week"),
            flattened_rows_per_record(d.method).alias("n"),
        )
        parts.append(
            per.groupBy("season", "week").agg(
                F.count(F.lit(1)).alias("records_read"),
                F.sum("n").cast("bigint").alias("rows_flattened"),
            ).select(F.lit(folder).alias("dataset"), "season", "week", "records_read", "rows_flattened",
                     F.col("rows_flattened").alias("rows_cleaned"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rerun_partition(
    spark: SparkSession, raw: DataFrame, dataset: WeeklyDataset, out_root: str, values: dict
) -> None:
    """Re-flatten one stored partition from ``raw`` (rows of that partition only) and replace it.

    The partition folder is overwritten directly, so an empty re-run leaves it empty and no
    other partition is touched.
    """
    flat = flatten_and_fill(raw, dataset.method)
    keys = list(dataset.partition_by)
    sub = "/".join(f"{k}={values[k]}" for k in keys)
    path = os.path.join(out_root, "flattened", dataset.folder, sub)
    write_csv(flat.drop(*keys).repartition(1), path, compression="gzip")


def weekly_partition_rerun(spark: SparkSession, root: str) -> DataFrame:
    """Flatten all games per (season, week), then re-run season 2022 week 5 from current versions only.

    Returns the stored folder read back: every other partition as first written, (2022, 5) as
    re-run.
    """
    from gridspark.operators.latest import latest_per_key

    d = BY_FOLDER["games"]
    out_root = new_run_dir(spark, "weekly_partition_rerun")
    games = read_table(spark, root, "games")
    flat, _ = run_flatten(spark, games, d, out_root)
    one = games.where((F.col("season") == 2022) & (F.col("week") == 5))
    rerun_partition(spark, latest_per_key(one, ["id"], ["fetched_at"]).dropDuplicates(), d, out_root, {"season": 2022, "week": 5})
    return read_flattened(spark, out_root, "games", flat.schema).select(*flat.columns)


def flattened_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Flattened games written as CSV per (season, week) and read back by header; arrays as JSON text."""
    d = BY_FOLDER["games"]
    out_root = new_run_dir(spark, "flattened_csv_roundtrip")
    flat, _ = run_flatten(spark, read_table(spark, root, "games"), d, out_root)
    files = [f for f in flat.schema.fields if f.name not in d.partition_by] + [flat.schema[c] for c in d.partition_by]
    from pyspark.sql import types as T

    text = read_csv(spark, os.path.join(out_root, "flattened", "games"), csv_schema(T.StructType(files)), d.partition_by)
    return text.select(*flat.columns)
