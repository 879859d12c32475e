from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridspark.functions.numbers import parse_number
from gridspark.operators.split import hash_split
from gridspark.plans import season as S
from tests.conftest import assert_same, read_sql


@pytest.mark.parametrize("which", ["mid", "odd"])
@pytest.mark.parametrize("job", ["flatten_records", "season_stats_pivot", "stat_value_junk_audit", "improvement_labels"])
def test_season_jobs_match_oracle(spark, request, which, job):
    root = request.getfixturevalue(which)
    assert_same(getattr(S, job)(spark, root), root, read_sql(S.__file__, job))


def test_number_parsing_cases(spark):
    vals = ["1.5", "1e3", "3-7", "1d", "NaN", None, " 42 ", "-0.8", "", "--", "inf", ".5", "5.", "1,0", "12\n"]
    df = spark.createDataFrame([(v,) for v in vals], "s STRING")
    got = [r[0] for r in df.select(parse_number("s")).collect()]
    assert got == [1.5, 1000.0, 0.0, 0.0, 0.0, 0.0, 42.0, -0.8, 0.0, 0.0, 0.0, 0.5, 5.0, 0.0, 0.0]


def _season_fixture(spark):
    talent = spark.createDataFrame([(2022, "Alder", "900.5"), (2022, "Birch", "n/a"), (2022, "Cedar", "700")], "year BIGINT, school STRING, talent STRING")
    players = spark.createDataFrame([(2023, "Alder", 100.0), (2023, "Birch", None)], "season BIGINT, team STRING, totalPPA DOUBLE")
    stats = spark.createDataFrame(
        [(2022, "Alder", "games", "12"), (2022, "Alder", "rushYards", "1000"), (2022, "Alder", "rushYards", "500"),
         (2022, "Birch", "games", "11"), (2022, "Cedar", "games", "12")],
        "season BIGINT, team STRING, statName STRING, statValue STRING",
    )
    rec = spark.createDataFrame(
        [(2022, "Alder", (12, 8, 0)), (2023, "Alder", (12, 10, 0)), (2022, "Birch", (12, 5, 0)), (2023, "Birch", (12, 5, 0)),
         (2022, "Cedar", (12, 3, 0)), (2023, "Cedar", (12, 9, 0))],
        "year BIGINT, team STRING, total STRUCT<games: BIGINT, wins: BIGINT, ties: BIGINT>",
    )
    return talent, players, stats, rec


def test_season_table_fixture(spark):
    t = S.season_team_table_from(*_season_fixture(spark))
    rows = {r.school: r for r in t.collect()}
    assert set(rows) == {"Alder", "Birch"}  # Cedar has no returning production
    a, b = rows["Alder"], rows["Birch"]
    assert (a.talent, a.totalppa, a.season_x, a.season_y, a.stats["games"], a.stats["rushYards"]) == (900.5, 100.0, 2023, 2022, 12.0, 1500.0)
    assert (a.total_wins, a.new_total_wins) == (8, 10)
    assert (b.talent, b.totalppa) == (0.0, 0.0) and "rushYards" not in b.stats
    assert "team_x" not in t.columns and "team_y" not in t.columns and "team" in t.columns


def test_training_matrix_excludes_leaks_and_requires_target(spark, mid):
    table = S.season_team_table(spark, mid)
    m = S.training_matrix_from(table).drop("__target")
    names = set(m.first().features)
    assert not any(n.startswith("new_") for n in names)
    assert not names & set(S.EXCLUDED_FEATURES)
    assert {"talent", "total_wins", "rushingYards"} <= names
    assert m.where(F.size("features") != len(names)).count() == 0
    with pytest.raises(KeyError):
        S.training_matrix_from(table.drop("new_total_wins"))
    with pytest.raises(KeyError):
        S.feature_names(table.drop("season_x"), S.stats_vocabulary(table))


def test_split_is_exact_and_independent_of_partitioning(spark):
    df = spark.range(0, 1234).select(F.concat(F.lit("s"), F.col("id").cast("string")).alias("school"), (F.col("id") % 7 + 2014).alias("year"))
    a = hash_split(df, ["school", "year"])
    b = hash_split(df.repartition(13, "year").orderBy(F.rand(3)), ["school", "year"])
    assert a.where("split = 'test'").count() == math.ceil(1234 / 5)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    small = hash_split(spark.range(35).select(F.col("id").cast("string").alias("school"), F.lit(1).alias("year")), ["school", "year"])
    assert small.where("split = 'test'").count() == 7


def test_scaling_uses_train_rows_only(spark, mid):
    sc = S.scaled_training_matrix(spark, mid)
    train = sc.where("split = 'train'")
    for name in ["talent", "total_wins"]:
        r = train.agg(F.avg(F.col("features")[name]).alias("m"), F.stddev_pop(F.col("features")[name]).alias("s")).first()
        assert abs(r.m) < 1e-9 and abs(r.s - 1) < 1e-9


def _np(p, col):
    rows = p.train.select(col, "label").collect()
    return np.array([r[col].toArray() for r in rows]), np.array([r.label for r in rows])


def test_least_squares_with_collinear_and_constant_features(spark):
    from gridspark.operators.least_squares import fit_least_squares
    from pyspark.ml.functions import array_to_vector

    rng = np.random.default_rng(1)
    a = rng.normal(size=30) * 1000 + 2018
    X = np.c_[a, 2 * a, np.full(30, 7.0), rng.normal(size=30)]
    y = 0.5 * a + X[:, 3] + rng.normal(size=30) * 0.1
    df = spark.createDataFrame([(list(map(float, r)), float(t)) for r, t in zip(X, y)], "xa ARRAY<DOUBLE>, label DOUBLE")
    b, c = fit_least_squares(df.select(array_to_vector("xa").alias("x"), "label"), "x", "label")
    ref = np.linalg.lstsq(np.c_[X - X.mean(0), np.ones(30)], y - y.mean(), rcond=None)[0]
    assert np.abs((X - X.mean(0)) @ b - (X - X.mean(0)) @ ref[:4]).max() < 1e-6
    assert abs(b[2]) < 1e-12


def test_test_rows_never_affect_scaling(spark, mid):
    m = S.with_split(S.training_matrix_from(S.season_team_table(spark, mid)))
    changed = m.withColumn(
        "features",
        F.when(F.col("split") == "test", F.transform_values("features", lambda k, v: v * 1000 + 7)).otherwise(F.col("features")),
    )
    a = S.scaled(m).where("split = 'train'").select("school", "year", "features")
    b = S.scaled(changed).where("split = 'train'").select("school", "year", "features")
    norm = lambda df: sorted((r.school, r.year, tuple(sorted((k, round(v, 9)) for k, v in r.features.items()))) for r in df.collect())
    assert norm(a) == norm(b)
