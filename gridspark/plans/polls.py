"""Jobs over the poll and recruiting feeds.

Poll releases (one row per season, week and region) can land again later with different ranks;
the latest ``fetched_at`` of a release is its current version. Recruiting rankings are landed
every week; a team's current ranking for a class year is its latest landing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.operators.latest import latest_per_key
from gridspark.sources.tables import read_table

RELEASE_KEY = ["season", "week", "division"]


def current_releases(rankings: DataFrame) -> DataFrame:
    return latest_per_key(rankings, RELEASE_KEY, ["fetched_at"])


def poll_rank_history_from(rankings: DataFrame) -> DataFrame:
    """Week-over-week movement per (season, division, poll, school) in the current releases."""
    cur = current_releases(rankings.select("season", "week", "division", "fetched_at", "polls"))
    entries = (
        cur.select("season", "week", "division", F.explode("polls").alias("p"))
        .select("season", "week", "division", F.col("p.poll").alias("poll"), F.explode("p.ranks").alias("r"))
        .select("season", "division", "poll", F.col("r.school").alias("school"), "week", F.col("r.rank").alias("rank"))
    )
    ranked = entries.groupBy("season", "division", "poll", "school", "week").agg(F.min("rank").alias("rank"))
    w = Window.partitionBy("season", "division", "poll", "school").orderBy("week")
    prev_week = F.lag("week").over(w)
    prev_rank = F.when(prev_week == F.col("week") - 1, F.lag("rank").over(w))
    out = ranked.select(
        "season", "division", "poll", "school", "week", "rank",
        prev_rank.alias("prev_rank"),
        F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("weeks_ranked"),
    )
    return out.select(
        "season", "division", "poll", "school", "week", "rank", "prev_rank",
        (F.col("prev_rank") - F.col("rank")).alias("rank_change"), "weeks_ranked",
    )


def recruiting_team_ranks_from(recruiting: DataFrame) -> DataFrame:
    """Per (year, team): rank, points and week of the latest landing (ties: higher week), and landings."""
    latest = F.max_by(F.struct("rank", "points", "week"), F.struct("fetched_at", "week"))
    return recruiting.groupBy("year", "team").agg(latest.alias("r"), F.count(F.lit(1)).alias("landings")).select(
        "year", "team", "r.rank", "r.points", "r.week", "landings"
    )


def poll_rank_history(spark: SparkSession, root: str) -> DataFrame:
    """Rank, previous week's rank, change and weeks ranked so far, per poll and school."""
    return poll_rank_history_from(read_table(spark, root, "rankings"))


def recruiting_team_ranks(spark: SparkSession, root: str) -> DataFrame:
    """One current recruiting ranking per team and year from the repeated weekly landings."""
    return recruiting_team_ranks_from(read_table(spark, root, "recruiting_teams"))
