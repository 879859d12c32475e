"""Everything known about a team before a game's week, from all feeds, in one table for game models.

A feature must not know the future: a row of some week sees only feed rows of earlier weeks of its season. So each feed is reduced
to sums per team and week first. A season has few weeks, and those of a team travel as one short array to its games,
where the earlier ones are added up. No game is ever joined with single drives or box scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.plans.games import team_form_from
from gridspark.plans.polls import current_releases
from gridspark.sources.tables import read_table


def poll_weeks(rankings: DataFrame) -> DataFrame:
    """Each ranked team of every current release."""
    current = current_releases(rankings.select("season", "week", "division", "fetched_at", "polls"))
    ranks = current.select("season", "week", F.explode("polls.ranks").alias("ranks")).select("season", "week", F.inline("ranks"))
    return ranks.select(F.col("season").alias("year"), "week", F.col("school").alias("team"), F.col("rank").alias("poll"))


def play_weeks(advanced_stats: DataFrame) -> DataFrame:
    """What each landing of a game changes in its team's sum and number of known values.

    A correction may land under a later week than the game. It then counts from that week on, and the former version until then.
    """
    landings = Window.partitionBy("season", "gameId", "team").orderBy("week", "fetched_at")
    known = lambda side: F.nanvl(f"{side}.ppa", F.lit(None).cast("double")).alias(side)
    versions = advanced_stats.select("season", "week", "gameId", "team", "fetched_at", known("offense"), known("defense"))
    latest = F.max(F.struct("fetched_at", "offense", "defense")).over(landings.rowsBetween(Window.unboundedPreceding, 0))
    changes = versions.withColumn("now", latest).withColumn("past", F.lag("now").over(landings))
    columns = []
    for side, name in (("offense", "off"), ("defense", "def")):
        now, past = F.col("now")[side], F.col("past")[side]
        columns.append((F.coalesce(now, F.lit(0.0)) - F.coalesce(past, F.lit(0.0))).alias(f"{name}_ppa"))
        columns.append((now.isNotNull().cast("long") - past.isNotNull().cast("long")).alias(f"{name}_games"))
    return changes.select(F.col("season").alias("year"), "week", "team", *columns)


def drive_weeks(drives: DataFrame) -> DataFrame:
    """Two rows per drive: its points for the offence, and against the defence."""
    points = (F.col("end_offense_score") - F.col("start_offense_score")).alias("points")
    once = drives.select("id", "season", "week", "offense", "defense", points).dropDuplicates(["id"])
    none, one = F.lit(None).cast("long"), F.lit(1).cast("long")

    def side(team: str, off: tuple[Column, Column], against: tuple[Column, Column]) -> Column:
        names = ("off_points", "off_drives", "def_points", "def_drives")
        return F.struct(F.col(team).alias("team"), *[value.alias(n) for value, n in zip((*off, *against), names)])

    scored = (F.col("points"), one)
    sides = F.array(side("offense", scored, (none, none)), side("defense", (none, none), scored))
    return once.select(F.col("season").alias("year"), "week", F.inline(sides))


def add_pregame_features(form: DataFrame, rankings: DataFrame, recruiting: DataFrame, advanced_stats: DataFrame, drives: DataFrame) -> DataFrame:
    """``form`` (a row per team and game, with ``year``, ``week``, ``team``) with six more columns, null where nothing is known.

    ``poll_rank`` is the best rank in the polls of the week before, ``recruiting_rank`` that of the latest earlier week. The others are
    means over the season so far: predicted points per play, and points per drive, with the ball and against it.
    """
    ranks = recruiting.select("year", "week", "team", F.col("rank").alias("recruiting"))
    feeds = poll_weeks(rankings)
    for feed in (ranks, play_weeks(advanced_stats), drive_weeks(drives)):
        feeds = feeds.unionByName(feed, allowMissingColumns=True)
    sums = [c for c in feeds.columns if c.startswith(("off_", "def_"))]
    weekly = feeds.groupBy("year", "team", "week").agg(
        F.min("poll").alias("poll"), F.min("recruiting").alias("recruiting"), *[F.sum(c).alias(c) for c in sums]
    )
    seasons = weekly.groupBy("year", "team").agg(F.sort_array(F.collect_list(F.struct("week", "poll", "recruiting", *sums))).alias("weeks"))

    earlier = F.filter("weeks", lambda w: w["week"] < F.col("week"))
    total = lambda c: F.aggregate(earlier, F.lit(0.0), lambda so_far, w: so_far + F.coalesce(w[c].cast("double"), F.lit(0.0)))
    last_week = F.filter("weeks", lambda w: w["week"] == F.col("week") - 1)
    recruited = F.filter(earlier, lambda w: w["recruiting"].isNotNull())
    return form.join(seasons, ["year", "team"], "left").select(
        *form.columns,
        F.get(last_week, F.lit(0))["poll"].alias("poll_rank"),
        F.try_element_at(recruited, F.lit(-1))["recruiting"].alias("recruiting_rank"),
        F.try_divide(total("off_ppa"), total("off_games")).alias("off_ppa"),
        F.try_divide(total("def_ppa"), total("def_games")).alias("def_ppa"),
        F.try_divide(total("off_points"), total("off_drives")).alias("off_points_per_drive"),
        F.try_divide(total("def_points"), total("def_drives")).alias("def_points_per_drive"),
    )


def pregame_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Each team's form, poll and recruiting ranks and efficiency going into each regular-season game."""
    feeds = [read_table(spark, root, name) for name in ("rankings", "recruiting_teams", "advanced_stats", "drives")]
    return add_pregame_features(team_form_from(read_table(spark, root, "games")), *feeds)
