"""Features known before a game: whole tables against SQL, and late corrections on rows made up for the test."""

from __future__ import annotations

from datetime import datetime

import pytest
from gridspark.plans.pregame import add_pregame_features, play_weeks, pregame_feature_table
from gridspark.sources.tables import read_table


def test_later_weeks_change_nothing(spark, small):
    feeds = [read_table(spark, small, name) for name in ("rankings", "recruiting_teams", "advanced_stats", "drives")]
    form = spark.createDataFrame([(2020, w, t) for w in (1, 6) for t in ("Lower Division", "Nobody")], "year long, week long, team string")
    whole = sorted(map(tuple, add_pregame_features(form, *feeds).collect()), key=str)
    early = sorted(map(tuple, add_pregame_features(form, *[f.where("week < 6") for f in feeds]).collect()), key=str)
    assert whole == early
    assert [r[3:] for r in whole if r[1] == 1 or r[2] == "Nobody"] == [(None,) * 6] * 3


def test_corrections_count_from_their_own_week(spark):
    day = lambda d: datetime(2022, 9, d)
    schema = "season long, week long, gameId long, team string, fetched_at timestamp, offense struct<ppa double>, defense struct<ppa double>"
    nan = float("nan")
    rows = [
        (2022, 1, 7, "A", day(1), (0.5,), (nan,)),
        (2022, 1, 7, "A", day(1), (0.5,), (nan,)),
        (2022, 1, 7, "A", day(2), (0.25,), (None,)),
        (2022, 3, 7, "A", day(9), (None,), (0.75,)),
        (2022, 3, 8, "A", day(9), None, (0.25,)),
    ]
    sums = play_weeks(spark.createDataFrame(rows, schema)).groupBy("week").sum("off_ppa", "off_games", "def_ppa", "def_games").collect()
    found = {r[0]: tuple(r)[1:] for r in sums}
    assert found == {1: pytest.approx((0.25, 1, 0, 0)), 3: pytest.approx((-0.25, -1, 1.0, 2))}
