from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridspark.plans import forecasts
from gridspark.plans.season import season_inputs, season_training_matrix


def walked(rows):
    """The same test season by season with NumPy: ``rows`` has year, label and features."""
    out = {}
    years = np.array([r[0] for r in rows])
    y, x = np.array([r[1] for r in rows], float), np.array([r[2] for r in rows], float)
    for year in sorted(set(years))[1:]:
        train, test = years < year, years == year
        mean, spread = x[train].mean(0), x[train].std(0)
        spread[np.ptp(x[train], axis=0) == 0] = 1
        z = (x - mean) / spread
        b = np.linalg.solve(z[train].T @ z[train] + np.eye(x.shape[1]), z[train].T @ (y[train] - y[train].mean()))
        missed = y[test] - y[train].mean() - z[test] @ b
        r2 = 1 - (missed**2).sum() / ((y[test] - y[test].mean()) ** 2).sum() if np.ptp(y[test]) else float((missed == 0).all())
        out[year] = (train.sum(), test.sum(), (missed**2).mean(), r2, ((y[test] - y[train].mean()) ** 2).mean())
    return out


def check(got, rows):
    expected = walked(rows)
    assert {r.year for r in got} == set(expected)
    for r in got:
        assert tuple(r)[1:] == pytest.approx(expected[r.year], rel=1e-6, abs=1e-8)


def test_walk_forward_equals_separate_fits(spark, mid):
    got = forecasts.season_walk_forward(spark, mid).collect()
    rows = season_training_matrix(spark, mid).collect()
    check(got, [(r.year, r.improvement, [r.features[k] for k in sorted(r.features)]) for r in rows])


def test_walk_forward_with_constant_features_and_labels(spark):
    draw = np.random.default_rng(4)
    rows = [(2015 + k // 9, int(k % 2 and k < 27), [2000.1, float(k > 20), *map(float, draw.normal(5e4, 3, 2))]) for k in range(36)]
    data = [(year, label, dict(zip("abcd", x))) for year, label, x in rows]
    schema = "year BIGINT, improvement BIGINT, features MAP<STRING, DOUBLE>"
    check(forecasts.walk_forward(spark.createDataFrame(data, schema)).collect(), rows)
    assert forecasts.walk_forward(spark.createDataFrame(data[:9], schema)).collect() == []
    assert forecasts.walk_forward(spark.createDataFrame([], schema)).collect() == []
    same = [(year, 1, x) for year, _, x in data]
    assert all((r.mse, r.r2) == (0, 1) for r in forecasts.walk_forward(spark.createDataFrame(same, schema)).collect())


def test_forecast_knows_nothing_of_the_coming_season(spark, mid, tmp_path):
    *feeds, records = season_inputs(spark, mid)
    coming = feeds[1].agg(F.max("season")).first()[0]
    got = {r.school: r for r in forecasts.forecast_next_season(*feeds, records, str(tmp_path / "a")).collect()}
    without = records.where(F.col("year") != coming)
    again = forecasts.forecast_next_season(*feeds, without, str(tmp_path / "b")).collect()
    assert got and {r.school: r.probability for r in again} == pytest.approx({s: r.probability for s, r in got.items()})
    wins = {r.team: r.total.wins for r in records.where(F.col("year") == coming - 1).collect()}
    assert all(r.season == coming and r.wins == wins[s] for s, r in got.items())

    fit = {r.feature: r.coefficient for r in spark.read.parquet(str(tmp_path / "a" / "coefficients")).collect()}
    intercept = fit.pop("intercept")
    train = season_training_matrix(spark, mid).where(F.col("year") < coming - 1).collect()
    x = np.array([[r.features.get(c, 0.0) for c in fit] for r in train])
    missed = 1 / (1 + np.exp(-(x @ np.array(list(fit.values())) + intercept))) - np.array([r.improvement for r in train])
    assert np.abs(np.r_[x.T @ missed + np.array(list(fit.values())), missed.sum()]).max() < 1e-4
    with pytest.raises(ValueError, match="need both"):
        forecasts.forecast_next_season(*feeds, records.where(F.col("year") == coming - 1), str(tmp_path / "c"))
