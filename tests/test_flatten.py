from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from gridspark.operators.flatten import flatten_structs, unnest
from gridspark.plans import flatten as FL
from tests.conftest import assert_same, duck, read_sql

SQL = FL.__file__


@pytest.mark.parametrize("which", ["mid", "odd"])
@pytest.mark.parametrize(
    "job", ["flatten_games", "flatten_team_stats", "flatten_player_stats", "flatten_rankings", "flatten_drives", "flatten_recruiting_teams"]
)
def test_flatten_jobs_match_oracle(spark, request, which, job):
    root = request.getfixturevalue(which)
    assert_same(getattr(FL, job)(spark, root), root, read_sql(SQL, job))


def test_row_audit_matches_oracle_and_flatten_counts(spark, mid):
    audit = FL.flatten_row_audit(spark, mid)
    assert_same(audit, mid, read_sql(SQL, "flatten_row_audit"))
    ps = FL.flatten_player_stats(spark, mid).groupBy("season", "week").count()
    got = {(r.season, r.week): r.rows_flattened for r in audit.where(F.col("dataset") == "player_stats").collect()}
    assert got == {(r.season, r.week): r["count"] for r in ps.collect()}


def test_team_stats_fixture(spark):
    df = spark.createDataFrame(
        [(1, [(10, "Alder", "North", "home", 21, [("yards", "350"), ("thirdDown", "3-7")]),
              (11, "Birch", None, "away", 14, [("yards", "280")])]),
         (2, [(12, "Cedar", "North", "home", 7, [])])],
        "id BIGINT, teams ARRAY<STRUCT<schoolId: BIGINT, school: STRING, conference: STRING, homeAway: STRING, points: BIGINT, "
        "stats: ARRAY<STRUCT<category: STRING, stat: STRING>>>>",
    )
    out = FL.fill_by_type(unnest(df, ["teams", "stats"], meta=["id", ["teams", "school"], ["teams", "conference"]]))
    assert out.columns == ["category", "stat", "id", "teams_school", "teams_conference"]
    assert sorted(tuple(r) for r in out.collect()) == [
        ("thirdDown", "3-7", 1, "Alder", "North"), ("yards", "280", 1, "Birch", "0"), ("yards", "350", 1, "Alder", "North")
    ]


def test_player_stats_fixture_prefix_and_null_leaf(spark):
    df = spark.createDataFrame(
        [(1, [("Alder", "North", "home", 21, [("rushing", [("YDS", [("7", "P One", "88"), ("9", "P Two", "12")]), ("TD", None)])])])],
        "id BIGINT, teams ARRAY<STRUCT<school: STRING, conference: STRING, homeAway: STRING, points: BIGINT, "
        "categories: ARRAY<STRUCT<name: STRING, types: ARRAY<STRUCT<name: STRING, athletes: ARRAY<STRUCT<id: STRING, name: STRING, stat: STRING>>>>>>>>",
    )
    meta = ["id", ["teams", "school"], ["teams", "categories", "name"], ["teams", "categories", "types", "name"]]
    out = unnest(df, ["teams", "categories", "types", "athletes"], meta=meta, meta_prefix="meta_")
    assert out.columns == ["id", "name", "stat", "meta_id", "meta_teams_school", "meta_teams_categories_name", "meta_teams_categories_types_name"]
    assert sorted(tuple(r) for r in out.collect()) == [("7", "P One", "88", 1, "Alder", "rushing", "YDS"), ("9", "P Two", "12", 1, "Alder", "rushing", "YDS")]
    with pytest.raises(ValueError):
        unnest(df, ["teams", "categories", "types", "athletes"], meta=meta)


def test_missing_paths_raise(spark):
    df = spark.createDataFrame([(1, [(1, "a")])], "id BIGINT, polls ARRAY<STRUCT<x: BIGINT, poll: STRING>>")
    with pytest.raises(ValueError):
        unnest(df, ["polls", "ranks"])
    with pytest.raises(ValueError):
        unnest(df, ["polls"], meta=["season"])


def test_flatten_structs_null_struct_gives_null_leaves(spark):
    df = spark.createDataFrame([(1, ("East", (900,)), [7, 14]), (2, None, [])],
                               "id BIGINT, venue STRUCT<name: STRING, size: STRUCT<seats: BIGINT>>, scores ARRAY<BIGINT>")
    out = flatten_structs(df)
    assert out.columns == ["id", "venue_name", "venue_size_seats", "scores"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, "East", 900, [7, 14]), (2, None, None, [])]


def test_flattened_csv_roundtrip_matches_flatten(spark, mid):
    back = FL.flattened_csv_roundtrip(spark, mid)
    flat = FL.flatten_games(spark, mid)
    arrays = {"home_line_scores", "away_line_scores"}
    expected = flat.select(*[F.to_json(c).alias(c) if c in arrays else F.col(c) for c in flat.columns])
    assert back.columns == expected.columns
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_weekly_partition_rerun_replaces_only_that_partition(spark, mid):
    out = FL.weekly_partition_rerun(spark, mid)
    con = duck(mid)
    first = FL.flatten_games(spark, mid)
    others = first.where(~((F.col("season") == 2022) & (F.col("week") == 5)))
    assert out.where(~((F.col("season") == 2022) & (F.col("week") == 5))).exceptAll(others).count() == 0
    assert others.exceptAll(out.where(~((F.col("season") == 2022) & (F.col("week") == 5)))).count() == 0
    n_current = con.execute("SELECT count(DISTINCT id) FROM games WHERE season = 2022 AND week = 5").fetchall()[0][0]
    assert out.where((F.col("season") == 2022) & (F.col("week") == 5)).count() == n_current


@pytest.mark.parametrize(
    ("name", "cut", "path"),
    [
        ("team_stats", "transform(teams, t -> struct(t.schoolId, t.school, t.conference, t.homeAway, t.stats)) AS teams", "teams.points"),
        ("games", "struct(venue.id, venue.name) AS venue", "venue.size"),
    ],
)
def test_a_missing_nested_field_is_an_error(spark, small, tmp_path, name, cut, path):
    from gridspark.sources.tables import read_table as read
    from gridspark.streaming.jobs import stream_table

    whole = read(spark, small, name)
    column = path.split(".")[0]
    whole.drop(column).join(whole.selectExpr("id", "fetched_at", cut), ["id", "fetched_at"]).limit(5).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (read, stream_table):
        with pytest.raises(ValueError, match=path):
            job(spark, str(tmp_path), name)


def test_advanced_stats_are_flat_and_filled(spark, small):
    from gridspark.plans.flatten import flatten_advanced_stats
    from gridspark.sources.tables import read_table as read

    flat = flatten_advanced_stats(spark, small)
    assert {"offense_standardDowns_ppa", "defense_passingDowns_successRate", "gameId"} <= set(flat.columns)
    assert flat.count() == read(spark, small, "advanced_stats").count()
    assert flat.where("offense_ppa IS NULL OR offense_standardDowns_ppa IS NULL").isEmpty()


def test_flat_files_are_gzipped_one_per_week(spark, tmp_path):
    """Landings made up for the test: each has one team whose many statistics are alike."""
    from gridspark.plans.flatten import BY_FOLDER, run_flatten
    from gridspark.sources.tables import schema_of

    stats = [("rushingYards", "100")] * 500
    rows = [(k, 2022, k % 2 + 1, None, [(1, "Alder", "East", "home", 7, stats)]) for k in range(20)]
    landed = spark.createDataFrame(rows, schema_of("team_stats")).repartition(4)
    _, counts = run_flatten(spark, landed, BY_FOLDER["team_stats"], str(tmp_path))
    files = sorted((tmp_path / "flattened" / "team_stats").rglob("part-*.csv.gz"))
    assert [f.parent.name for f in files] == ["week=1", "week=2"]
    assert counts["rows_flattened"] == 10_000 and sum(f.stat().st_size for f in files) < 10_000
