from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from gridspark.plans import flatten as FL
from gridspark.streaming import jobs as J
from tests.conftest import assert_same, read_sql


def test_team_stats_stream_flatten_equals_batch(spark, mid):
    assert_same(J.team_stats_stream_flatten(spark, mid), mid, read_sql(FL.__file__, "flatten_team_stats"))


def test_player_stats_stream_flatten_equals_batch(spark, mid):
    assert_same(J.player_stats_stream_flatten(spark, mid), mid, read_sql(FL.__file__, "flatten_player_stats"))


@pytest.mark.parametrize("which", ["mid", "odd"])
def test_rankings_stream_latest_matches_oracle(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(J.rankings_stream_latest(spark, root), root, read_sql(J.__file__, "rankings_stream_latest"))


def _land_in_parts(src: str, folder: str, name: str, parts: int, seed: int = 3) -> list[str]:
    """Split a landed table into shuffled part files (late and early landings mixed)."""
    t = pq.read_table(os.path.join(src, f"{name}.parquet"))
    import numpy as np

    order = np.random.default_rng(seed).permutation(t.num_rows)
    t = t.take(order)
    paths = []
    step = -(-t.num_rows // parts)
    for i in range(parts):
        p = os.path.join(folder, f"{name}-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), p)
        paths.append(p)
    return paths


def test_older_landing_never_replaces_a_newer_one(spark, tmp_path):
    versions = [[(1, "new", "2024-01-02")], [(1, "old", "2024-01-01"), (2, "x", "2024-01-01")]]
    for rows in versions:
        landed = spark.createDataFrame(rows, "id BIGINT, v STRING, day STRING").selectExpr("id", "v", "CAST(day AS TIMESTAMP) AS fetched_at")
        landed.write.mode("append").parquet(str(tmp_path / "landings"))
    got = J.current_rows(spark, str(tmp_path / "landings"), landed.schema, ["id"])
    assert {r.id: r.v for r in got.collect()} == {1: "new", 2: "x"}


def test_flat_rows_are_not_sorted_by_week(spark, small, tmp_path, monkeypatch):
    """Each task keeps the files of all weeks open, so that flat rows need no sort before they are written."""
    from gridspark.streaming import jobs

    setting, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    usual = spark.conf.get(setting)
    monkeypatch.setattr(jobs, "run_available", lambda *_: seen.append(int(spark.conf.get(setting))))
    jobs.stream_flatten(spark, jobs.stream_table(spark, small, "player_stats"), "player_stats", str(tmp_path / "out"), str(tmp_path / "progress"))
    assert seen and seen[0] >= 150
    assert spark.conf.get(setting) == usual
