"""Declared schemas of the landed feeds and the reader that enforces them.

Every landed table is read with its declared schema, so that a job sees the same types whatever
the files infer, and only the columns a plan touches are scanned (Parquet column pruning and
nested-field pruning apply). ``read_table`` also checks that each declared column and nested field
exists in the files: a missing path is an error, never a silent column of nulls.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CLOCK = "STRUCT<minutes: BIGINT, seconds: BIGINT>"
SPLIT = "STRUCT<games: BIGINT, wins: BIGINT, losses: BIGINT, ties: BIGINT>"
DOWNS = "STRUCT<ppa: DOUBLE, successRate: DOUBLE>"
ADVANCED = (
    "STRUCT<plays: BIGINT, drives: BIGINT, ppa: DOUBLE, successRate: DOUBLE, explosiveness: DOUBLE, "
    f"standardDowns: {DOWNS}, passingDowns: {DOWNS}>"
)

# Declared schemas of the weekly and season feeds, as landed.
SCHEMAS: dict[str, str] = {
    "games": (
        "id BIGINT, season BIGINT, week BIGINT, season_type STRING, start_date TIMESTAMP, "
        "completed BOOLEAN, neutral_site BOOLEAN, conference_game BOOLEAN, attendance BIGINT, "
        "venue STRUCT<id: BIGINT, name: STRING, size: STRUCT<seats: BIGINT>>, "
        "home_id BIGINT, home_team STRING, home_conference STRING, home_points BIGINT, "
        "home_line_scores ARRAY<BIGINT>, away_id BIGINT, away_team STRING, away_conference STRING, "
        "away_points BIGINT, away_line_scores ARRAY<BIGINT>, notes STRING, fetched_at TIMESTAMP"
    ),
    "team_stats": (
        "id BIGINT, season BIGINT, week BIGINT, fetched_at TIMESTAMP, "
        "teams ARRAY<STRUCT<schoolId: BIGINT, school: STRING, conference: STRING, homeAway: STRING, "
        "points: BIGINT, stats: ARRAY<STRUCT<category: STRING, stat: STRING>>>>"
    ),
    "player_stats": (
        "id BIGINT, season BIGINT, week BIGINT, fetched_at TIMESTAMP, "
        "teams ARRAY<STRUCT<school: STRING, conference: STRING, homeAway: STRING, points: BIGINT, "
        "categories: ARRAY<STRUCT<name: STRING, types: ARRAY<STRUCT<name: STRING, "
        "athletes: ARRAY<STRUCT<id: STRING, name: STRING, stat: STRING>>>>>>>>"
    ),
    "rankings": (
        "season BIGINT, seasonType STRING, week BIGINT, division STRING, fetched_at TIMESTAMP, "
        "polls ARRAY<STRUCT<poll: STRING, ranks: ARRAY<STRUCT<rank: BIGINT, school: STRING, "
        "conference: STRING, firstPlaceVotes: BIGINT, points: BIGINT>>>>"
    ),
    "drives": (
        "id BIGINT, game_id BIGINT, season BIGINT, week BIGINT, offense STRING, "
        "offense_conference STRING, defense STRING, defense_conference STRING, drive_number BIGINT, "
        f"scoring BOOLEAN, start_period BIGINT, start_yardline BIGINT, start_time {CLOCK}, "
        f"end_period BIGINT, end_yardline BIGINT, end_time {CLOCK}, elapsed {CLOCK}, plays BIGINT, "
        "yards BIGINT, drive_result STRING, is_home_offense BOOLEAN, start_offense_score BIGINT, "
        "start_defense_score BIGINT, end_offense_score BIGINT, end_defense_score BIGINT"
    ),
    "recruiting_teams": (
        "year BIGINT, week BIGINT, rank BIGINT, team STRING, points DOUBLE, fetched_at TIMESTAMP"
    ),
    "advanced_stats": (
        "gameId BIGINT, season BIGINT, week BIGINT, team STRING, opponent STRING, "
        f"offense {ADVANCED}, defense {ADVANCED}, fetched_at TIMESTAMP"
    ),
    "records": (
        "year BIGINT, teamId BIGINT, team STRING, conference STRING, division STRING, "
        f"expectedWins DOUBLE, total {SPLIT}, conferenceGames {SPLIT}, homeGames {SPLIT}, "
        f"awayGames {SPLIT}"
    ),
    "stats_season": "season BIGINT, team STRING, conference STRING, statName STRING, statValue STRING",
    "player_returning": (
        "season BIGINT, team STRING, conference STRING, totalPPA DOUBLE, totalPassingPPA DOUBLE, "
        "totalReceivingPPA DOUBLE, totalRushingPPA DOUBLE, percentPPA DOUBLE, "
        "percentPassingPPA DOUBLE, percentReceivingPPA DOUBLE, percentRushingPPA DOUBLE, "
        "usage DOUBLE, passingUsage DOUBLE, receivingUsage DOUBLE, rushingUsage DOUBLE"
    ),
    "talent": "year BIGINT, school STRING, talent STRING",
    "api_responses": (
        "response_id BIGINT, endpoint STRING, season BIGINT, conference STRING, "
        "requested_at TIMESTAMP, status BIGINT, body STRING"
    ),
}


def schema_of(name: str) -> T.StructType:
    """The declared schema of a landed dataset."""
    return T.StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def missing_paths(declared: T.DataType, present: T.DataType, path: str = "") -> list[str]:
    """Fields of ``declared``, at any depth, that ``present`` lacks."""
    if isinstance(declared, T.ArrayType):
        return missing_paths(declared.elementType, getattr(present, "elementType", T.NullType()), path)
    if not isinstance(declared, T.StructType):
        return []
    known = {f.name: f.dataType for f in getattr(present, "fields", [])}
    found = []
    for f in declared.fields:
        here = f"{path}.{f.name}" if path else f.name
        found += missing_paths(f.dataType, known[f.name], here) if f.name in known else [here]
    return found


def check_schema(spark: SparkSession, path: str, name: str) -> None:
    """Raise ``ValueError`` if the files under ``path`` lack a field that dataset ``name`` declares."""
    key = (spark.sparkContext.applicationId, path)
    if key in _CHECKED:
        return
    missing = missing_paths(schema_of(name), spark.read.parquet(path).schema)
    if missing:
        raise ValueError(f"{name}: declared fields missing from {path}: {missing}")
    _CHECKED.add(key)


# Paths already checked in this application, so repeated jobs skip the footer read.
_CHECKED: set[tuple[str, str]] = set()


def read_table(spark: SparkSession, root: str, name: str, check: bool = True) -> DataFrame:
    """Read landed dataset ``name`` under ``root`` with its declared schema.

    With ``check`` the file footers are consulted (once per path and application) and a declared
    field absent from the files, nested ones included, raises ``ValueError``.
    """
    path = table_path(root, name)
    if check:
        check_schema(spark, path, name)
    return spark.read.schema(schema_of(name)).parquet(path)
