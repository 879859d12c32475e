"""What inner joins drop: the team-games and team-seasons that never reach a feature table, and why.

The weekly feature job and the season table join several feeds, and a row missing from one feed removes the team without a trace. These
jobs list such rows with the feeds that lack them, so that they can be fetched again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.plans.games import team_form_features
from gridspark.sources.tables import read_table


def _landed(feed: DataFrame, detail: str, prefix: str) -> DataFrame:
    """Per game: the teams whose latest landing has at least one statistic.

    ``detail`` is an expression for an entry ``t`` of ``teams`` that tells whether it has any.
    """
    schools = F.expr(f"transform(filter(teams, t -> {detail}), t -> t.school)")
    latest = F.max_by(F.coalesce(schools, F.array().cast("array<string>")), "fetched_at")
    return feed.groupBy(F.col("id").alias("game_id")).agg(latest.alias(f"{prefix}_schools"))


def weekly_losses(form: DataFrame, games: DataFrame, team_stats: DataFrame, player_stats: DataFrame) -> DataFrame:
    """Rows of ``form`` that lack a team box score or an athlete box score, with what has landed of either."""
    current = games.groupBy(F.col("id").alias("game_id")).agg(F.max_by("completed", "fetched_at").alias("completed"))
    any_athlete = "exists(t.categories, c -> exists(c.types, y -> coalesce(size(y.athletes), 0) > 0))"
    joined = (
        form.select("year", "week", "game_id", "team")
        .join(current, "game_id")
        .join(_landed(team_stats, "coalesce(size(t.stats), 0) > 0", "team"), "game_id", "left")
        .join(_landed(player_stats, f"coalesce({any_athlete}, false)", "player"), "game_id", "left")
    )
    has = lambda prefix: F.coalesce(F.array_contains(F.array_compact(f"{prefix}_schools"), F.col("team")), F.lit(False))
    flagged = joined.select(
        "year", "week", "game_id", "team", "completed",
        F.col("team_schools").isNotNull().alias("team_stats_landed"), has("team").alias("has_team_stats"),
        F.col("player_schools").isNotNull().alias("player_stats_landed"), has("player").alias("has_player_stats"),
    )
    return flagged.where(~(F.col("has_team_stats") & F.col("has_player_stats")))


def weekly_join_losses(spark: SparkSession, root: str) -> DataFrame:
    """Team-games that the weekly feature job drops, with the box score that is missing."""
    feeds = [read_table(spark, root, name) for name in ("games", "team_stats", "player_stats")]
    return weekly_losses(team_form_features(spark, root), *feeds)


def season_losses(talent: DataFrame, returning: DataFrame, stats: DataFrame, records: DataFrame) -> DataFrame:
    """Team-seasons that at least one feed has and at least one lacks. One grouping over the keys of all feeds, no joins."""
    keys = [
        ("has_talent", talent, "school", F.col("year")),
        ("has_returning", returning, "team", F.col("season") - 1),
        ("has_stats", stats, "team", F.col("season")),
        ("has_records", records, "team", F.col("year")),
        ("has_next_records", records, "team", F.col("year") - 1),
    ]
    rows = None
    for flag, feed, team, year in keys:
        part = feed.select(F.col(team).alias("team"), year.cast("bigint").alias("year"), F.lit(flag).alias("flag")).distinct()
        rows = part if rows is None else rows.unionByName(part)
    flags = [flag for flag, *_ in keys]
    has = [F.bool_or(F.col("flag") == flag).alias(flag) for flag in flags]
    per_team = rows.groupBy("team", "year").agg(*has)
    followed = records.select((F.col("year") - 1).alias("year")).distinct()
    known = F.col("has_talent") | F.col("has_stats") | F.col("has_records")
    complete = F.col("has_talent") & F.col("has_returning") & F.col("has_stats") & F.col("has_records") & F.col("has_next_records")
    return per_team.where(known & ~complete).join(followed, "year", "left_semi").select("team", "year", *flags)


def season_join_losses(spark: SparkSession, root: str) -> DataFrame:
    """Team-seasons that the season table drops, with the feeds that lack them."""
    return season_losses(*[read_table(spark, root, name) for name in ("talent", "player_returning", "stats_season", "records")])
