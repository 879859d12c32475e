"""Structured Streaming jobs over landed feeds.

Every job reads a landed table as a file stream (new files are new micro-batches), keeps its
progress in a checkpoint folder, and writes through a sink whose replays are harmless, so a job can
be stopped at any point and restarted with the same checkpoint without losing or double-applying a
row:

* flattening jobs append flattened rows to a Parquet folder partitioned by season and week; the
  file sink commits each batch exactly once through its metadata log;
* jobs for current tables append landings the same way, and readers keep the latest version of each key (``current_rows``), so late, repeated and
  unordered rows change nothing. To compact such a folder, write its current rows to a new one;
* the form job recomputes the form features of just the team-seasons a batch touched (including those a corrected game no longer involves).
  Each batch writes one folder of revisions, which a replay overwrites, and readers keep the last revision of each team-season.

Jobs run with ``availableNow``: they process everything landed so far and stop, which is how a
scheduled incremental job runs; the same code runs continuously with a processing-time trigger.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from gridspark.operators.form import FEATURES
from gridspark.operators.latest import latest_per_key
from gridspark.plans.flatten import flatten_and_fill
from gridspark.plans.games import TEAM_GAME_COLUMNS, team_form_from
from gridspark.plans.polls import RELEASE_KEY
from gridspark.session import new_run_dir
from gridspark.sources.csv import open_partitions
from gridspark.sources.files import child_names
from gridspark.sources.tables import check_schema, schema_of, table_path

#: Landed bytes that one batch takes.
BATCH_BYTES = 8 * 1024**3


def stream_table(spark: SparkSession, root: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A landed table under ``root`` as a file stream with its declared schema.

    The table is a folder ``<name>.parquet`` of part files, as Spark writes it, or files ``<name>.parquet`` and
    ``<name>-<part>.parquet``. Each batch takes new files of up to ``batch_bytes`` together, one at least, so a backlog is
    caught up in few large merges. A declared field that the files lack is an error.
    """
    reader = spark.readStream.schema(schema_of(name)).option("maxBytesPerTrigger", batch_bytes)
    path = table_path(root, name)
    if is_folder(spark, path):
        check_schema(spark, path, name)
        return reader.parquet(path)
    files = os.path.join(root, f"{{{name},{name}-*}}.parquet")
    if any_file(spark, files):
        check_schema(spark, files, name)
    return reader.option("pathGlobFilter", f"{{{name}.parquet,{name}-*.parquet}}").parquet(root)


def any_file(spark: SparkSession, pattern: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def run_available(writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> None:
    """Start ``writer`` with its checkpoint, process everything available, and wait for the end."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    q = w.start(path) if path else w.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"streaming query failed: {q.exception()}")


# ---------------------------------------------------------------------------------------------
# Building blocks with explicit folders (used by the jobs below and by callers with their own
# layout).

def stream_flatten(spark: SparkSession, source: DataFrame, method: str, out: str, checkpoint: str) -> None:
    """Append the flattened rows of every landing to ``out``, partitioned by season and week."""
    flat = flatten_and_fill(source, method)
    with open_partitions(spark):
        run_available(flat.writeStream.format("parquet").partitionBy("season", "week").outputMode("append"), checkpoint, out)


def stream_landings(source: DataFrame, out: str, checkpoint: str) -> None:
    """Append every landing to the Parquet folder ``out``, each exactly once."""
    run_available(source.writeStream.format("parquet").outputMode("append"), checkpoint, out)


def current_rows(spark: SparkSession, landings: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The latest version by ``fetched_at`` of each key among the landings in a folder; none if nothing has landed."""
    if not child_names(spark, landings, ""):
        return spark.createDataFrame([], schema)
    return latest_per_key(spark.read.schema(schema).parquet(landings), keys, ["fetched_at"])


def stream_team_form(source: DataFrame, games: str, form: str, checkpoint: str) -> None:
    """Keep game landings in ``games`` and revisions of team form in ``form``, one folder per batch in each; ``current_form`` reads the result."""
    schema = source.schema

    def revise(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(os.path.join(games, f"epoch={epoch}"))
        landed = spark.read.schema(T.StructType([*schema, T.StructField("epoch", T.LongType())])).parquet(games)
        # All versions of the batch's games count, so that a team which a correction took out of a game is revised too.
        versions = landed.join(landed.where(F.col("epoch") == epoch).select("id").distinct(), "id", "left_semi")
        groups = versions.select(F.col("season").alias("year"), F.explode(F.array("home_team", "away_team")).alias("team")).distinct()
        current = latest_per_key(landed.drop("epoch"), ["id"], ["fetched_at"])
        sides = current.select("id", F.col("season").alias("year"), F.explode(F.array("home_team", "away_team")).alias("team"))
        involved = current.join(sides.join(groups, ["year", "team"], "left_semi"), "id", "left_semi")
        # A team-season left without games has one row without a game.
        rows = groups.join(team_form_from(involved), ["year", "team"], "left")
        rows.write.mode("overwrite").parquet(os.path.join(form, f"epoch={epoch}"))

    run_available(source.writeStream.foreachBatch(revise), checkpoint)


def current_form(spark: SparkSession, form: str) -> DataFrame:
    """The last revision of every team-season's form."""
    if not child_names(spark, form, "epoch="):
        return team_form_from(spark.createDataFrame([], schema_of("games")))
    revisions = spark.read.parquet(form)
    last = revisions.groupBy("year", "team").agg(F.max("epoch").alias("epoch"))
    return revisions.join(last, ["year", "team", "epoch"], "left_semi").where("game_id IS NOT NULL").select(*TEAM_GAME_COLUMNS, *FEATURES)


# ---------------------------------------------------------------------------------------------
# Jobs of (spark, root): each runs in a fresh folder under the shared root and returns its output.

def _folders(spark: SparkSession, job: str) -> tuple[str, str]:
    run = new_run_dir(spark, job)
    return os.path.join(run, "out"), os.path.join(run, "checkpoint")


TEAM_STATS_COLUMNS = ("category", "stat", "id", "teams_schoolId", "teams_school", "teams_conference", "teams_homeAway",
                      "teams_points", "season", "week", "fetched_at")
PLAYER_STATS_COLUMNS = ("id", "name", "stat", "meta_id", "meta_teams_school", "meta_teams_conference", "meta_teams_homeAway",
                        "meta_teams_points", "meta_teams_categories_name", "meta_teams_categories_types_name", "season", "week",
                        "fetched_at")


def _flatten_job(name: str, method: str, columns) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, root: str) -> DataFrame:
        out, ckpt = _folders(spark, f"{name}_stream_flatten")
        stream_flatten(spark, stream_table(spark, root, name), method, out, ckpt)
        return spark.read.parquet(out).select(*columns)
    return job


def team_stats_stream_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Team box-score landings flattened continuously into a folder partitioned by season and week."""
    return _flatten_job("team_stats", "team_stats", TEAM_STATS_COLUMNS)(spark, root)


def player_stats_stream_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Player box-score landings flattened continuously into athlete-statistic rows by season and week."""
    return _flatten_job("player_stats", "player_stats", PLAYER_STATS_COLUMNS)(spark, root)


def _current(spark: SparkSession, root: str, name: str, keys: list[str]) -> DataFrame:
    landings, checkpoint = _folders(spark, f"{name}_stream_current")
    source = stream_table(spark, root, name)
    stream_landings(source, landings, checkpoint)
    return current_rows(spark, landings, source.schema, keys)


def games_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Game landings applied as they arrive to a current games table keyed by id."""
    return _current(spark, root, "games", ["id"])


def rankings_stream_latest(spark: SparkSession, root: str) -> DataFrame:
    """The flattened current poll standings, maintained as releases and their re-landings arrive."""
    return flatten_and_fill(_current(spark, root, "rankings", RELEASE_KEY), "rankings")


def team_form_stream(spark: SparkSession, root: str) -> DataFrame:
    """Team form features kept up to date as game landings stream in, corrections revising later games."""
    run = new_run_dir(spark, "team_form_stream")
    games, form, checkpoint = (os.path.join(run, p) for p in ("games", "form", "checkpoint"))
    stream_team_form(stream_table(spark, root, "games"), games, form, checkpoint)
    return current_form(spark, form)
