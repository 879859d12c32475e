from __future__ import annotations

import json
import os

import pytest

from gridspark.functions.names import drop_strict, prefix_columns, standardize_columns, standardize_name
from gridspark.functions.nulls import drop_null_keys, fill_by_type, fill_numeric
from gridspark.operators.joins import merge
from gridspark.session import new_run_dir
from gridspark.sources.json_files import read_json_documents, read_weekly_landing


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_json_documents_list_object_and_bad_roots(spark):
    run = new_run_dir(spark, "json_docs")
    _write(os.path.join(run, "a", "list.json"), json.dumps([{"z": 1}, {"z": 2}], indent=4))
    _write(os.path.join(run, "b", "obj.json"), json.dumps({"z": 3}, indent=4))
    _write(os.path.join(run, "c", "empty.json"), "[]")
    _write(os.path.join(run, "d", "scalar.json"), "42")
    _write(os.path.join(run, "e", "broken.json"), '[{"z": 1}, {"z"')
    assert sorted(r.z for r in read_json_documents(spark, os.path.join(run, "a"), "z BIGINT").collect()) == [1, 2]
    assert [r.z for r in read_json_documents(spark, os.path.join(run, "b"), "z BIGINT").collect()] == [3]
    assert read_json_documents(spark, os.path.join(run, "c"), "z BIGINT").count() == 0
    for bad in ("d", "e"):
        with pytest.raises(Exception):
            read_json_documents(spark, os.path.join(run, bad), "z BIGINT").collect()


def test_weekly_landing_layout_gives_season_and_week(spark):
    run = new_run_dir(spark, "landing_layout")
    # Made-up landed bodies in the archive's folder layout.
    for year, week in [(2022, 1), (2022, 2), (2023, 15)]:
        _write(os.path.join(run, "raw", "games", str(year), f"week_{week}.json"), json.dumps([{"id": year * 100 + week}]))
    df = read_weekly_landing(spark, run, "games", "id BIGINT")
    assert sorted((r.id, r.landed_season, r.landed_week) for r in df.collect()) == [
        (202201, 2022, 1), (202202, 2022, 2), (202315, 2023, 15)
    ]
    assert read_weekly_landing(spark, run, "games", "id BIGINT", years=[2023]).count() == 1


def test_name_cleaning_and_prefix(spark):
    assert [standardize_name(n) for n in [" Win % ", "statName", "homeGames.ties"]] == ["win_percent", "statname", "homegames.ties"]
    df = spark.createDataFrame([(1, 2)], "`Win %` BIGINT, teamId BIGINT")
    assert standardize_columns(df).columns == ["win_percent", "teamid"]
    assert prefix_columns(df, "new_", exclude=["teamId"]).columns == ["new_Win %", "teamId"]
    with pytest.raises(ValueError):
        standardize_columns(spark.createDataFrame([(1, 2)], "A BIGINT, a BIGINT"))
    with pytest.raises(KeyError):
        drop_strict(df, ["nope"])
    assert drop_strict(df, ["nope"], ignore_missing=["nope"]).columns == df.columns


def test_fills_and_null_keys(spark):
    df = spark.createDataFrame([(None, None, None, float("nan"), None)], "a BIGINT, b STRING, c BOOLEAN, d DOUBLE, e ARRAY<BIGINT>")
    got = fill_by_type(df).first()
    assert (got.a, got.b, got.c, got.e) == (0, "0", False, None) and got.d != got.d  # NaN is not null: kept
    r = fill_numeric(df).first()
    assert (r.a, r.b, r.d) == (0, None, 0.0)
    keyed = spark.createDataFrame([(1, "x"), (None, "y")], "k BIGINT, v STRING")
    assert drop_null_keys(keyed, ["k"]).count() == 1


def test_merge_suffixes_and_null_keys(spark):
    left = spark.createDataFrame([(None, "a", 1), (None, "b", 2), (3, "c", 3)], "k BIGINT, name STRING, v BIGINT")
    right = spark.createDataFrame([(None, 10), (None, 20), (3, 30)], "key BIGINT, v BIGINT")
    out = merge(left, right, ["k"], ["key"])
    assert out.columns == ["k", "name", "v_x", "key", "v_y"]
    assert out.count() == 5
    assert merge(left, right, ["k"], ["key"], null_safe=False).count() == 1
    same = merge(left, right.withColumnRenamed("key", "k"), ["k"])
    assert same.columns == ["k", "name", "v_x", "v_y"]


def test_read_table_rejects_missing_declared_column(spark):
    from gridspark.sources.tables import read_table

    run = new_run_dir(spark, "missing_col")
    spark.createDataFrame([(1, 2022)], "year BIGINT, school STRING").selectExpr("year", "CAST(school AS STRING) AS school") \
        .write.parquet(os.path.join(run, "talent.parquet"))
    with pytest.raises(ValueError):
        read_table(spark, run, "talent")
