"""Join losses and drive efficiency on small hand-worked feeds."""

from __future__ import annotations

from datetime import datetime

from gridspark.plans.efficiency import drive_efficiency
from gridspark.plans.losses import season_losses, weekly_losses

EARLY, LATE = datetime(2022, 9, 1), datetime(2022, 9, 9)


def test_drive_efficiency_counts_repeats_once(spark):
    schema = (
        "id long, season long, offense string, defense string, scoring boolean, plays long, yards long,"
        " start_offense_score long, end_offense_score long"
    )
    drives = [
        (1, 2022, "A", "B", True, 10, 75, 0, 7),
        (1, 2022, "A", "B", True, 10, 75, 0, 7),
        (2, 2022, "A", "B", False, 0, 0, 7, 7),
        (3, 2022, "B", "A", False, 4, -3, 0, 0),
        (4, 2023, "A", "C", False, 0, 5, 0, 0),
    ]
    found = {(r.season, r.team): tuple(r)[2:] for r in drive_efficiency(spark.createDataFrame(drives, schema)).collect()}
    assert found == {
        (2022, "A"): (2, 10, 75, 7, 0.5, 7.5, 1, 4, -3, 0, 0.0, -0.75),
        (2022, "B"): (1, 4, -3, 0, 0.0, -0.75, 2, 10, 75, 7, 0.5, 7.5),
        (2023, "A"): (1, 0, 5, 0, 0.0, None, 0, 0, 0, 0, None, None),
        (2023, "C"): (0, 0, 0, 0, None, None, 1, 0, 5, 0, 0.0, None),
    }


def test_weekly_losses_judge_the_latest_landing(spark):
    form = spark.createDataFrame([(2022, 1, g, t) for g in (1, 2, 3) for t in "AB"], "year long, week long, game_id long, team string")
    games = spark.createDataFrame(
        [(1, EARLY, False), (1, LATE, True), (2, EARLY, True), (3, EARLY, True)], "id long, fetched_at timestamp, completed boolean"
    )
    stats = "id long, fetched_at timestamp, teams array<struct<school string, stats array<struct<category string, stat string>>>>"
    one = [("yards", "3")]
    team_stats = spark.createDataFrame(
        [(1, EARLY, [("A", one), ("B", one)]), (1, LATE, [("A", one), ("B", [])]), (2, EARLY, [("A", one), ("B", one)])], stats
    )
    players = (
        "id long, fetched_at timestamp, teams array<struct<school string, categories array<struct<name string,"
        " types array<struct<name string, athletes array<struct<id string, name string, stat string>>>>>>>>"
    )
    full, hollow = [("passing", [("YDS", [("1", "X", "5")])])], [("passing", [("YDS", None)])]
    player_stats = spark.createDataFrame(
        [(1, EARLY, [("A", full), ("B", full)]), (2, EARLY, [("A", full), ("B", hollow)])], players
    )
    found = sorted(tuple(r)[2:] for r in weekly_losses(form, games, team_stats, player_stats).collect())
    assert found == [
        (1, "B", True, True, False, True, True),
        (2, "B", True, True, True, True, False),
        (3, "A", True, False, False, False, False),
        (3, "B", True, False, False, False, False),
    ]


def test_season_losses_name_the_missing_feed(spark):
    talent = spark.createDataFrame([(2020, "A"), (2020, "A "), (2020, "B"), (2021, "A")], "year long, school string")
    returning = spark.createDataFrame([(2021, "A"), (2021, "C")], "season long, team string")
    stats = spark.createDataFrame([(2020, "A"), (2020, "A"), (2020, "B")], "season long, team string")
    records = spark.createDataFrame([(2020, "A"), (2020, "B"), (2021, "A"), (2021, "B")], "year long, team string")
    found = sorted(tuple(r) for r in season_losses(talent, returning, stats, records).collect())
    assert found == [("A ", 2020, True, False, False, False, False), ("B", 2020, True, False, True, True, True)]
