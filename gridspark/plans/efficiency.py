"""Season efficiency of every team from the drive feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.sources.tables import read_table

SIDES = (("off", "offense"), ("def", "defense"))


def drive_efficiency(drives: DataFrame) -> DataFrame:
    """One row per season and team: drives, plays, yards, points and rates with the ball and against it.

    Repeated landings of a drive count once. Each drive gives one row to its offence and one to its defence, and a single
    grouping adds up both, so a team that only ever defends still has a row.
    """
    once = drives.select(
        "id", "season", "offense", "defense", "scoring", "plays", "yards",
        (F.col("end_offense_score") - F.col("start_offense_score")).alias("points"),
    ).dropDuplicates(["id"])
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(column).alias("team")) for side, column in SIDES])
    rows = once.select("season", F.inline(sides), "scoring", "plays", "yards", "points")
    sums = []
    for side, _ in SIDES:
        of = lambda value, side=side: F.coalesce(F.sum(F.when(F.col("side") == side, value)), F.lit(0)).cast("bigint")
        sums += [of(F.lit(1)).alias(f"{side}_drives"), of(F.col("scoring").cast("int")).alias(f"{side}_scores")]
        sums += [of(F.col(c)).alias(f"{side}_{c}") for c in ("plays", "yards", "points")]
    totals = rows.groupBy("season", "team").agg(*sums)
    columns = []
    for side, _ in SIDES:
        columns += [f"{side}_{c}" for c in ("drives", "plays", "yards", "points")]
        columns.append(F.try_divide(f"{side}_scores", f"{side}_drives").cast("double").alias(f"{side}_scoring_rate"))
        columns.append(F.try_divide(f"{side}_yards", f"{side}_plays").cast("double").alias(f"{side}_yards_per_play"))
    return totals.select("season", "team", *columns)


def team_drive_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Each team's efficiency per season, on offence and on defence."""
    return drive_efficiency(read_table(spark, root, "drives"))
