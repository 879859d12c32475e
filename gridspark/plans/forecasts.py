"""Forecasts tested as they would be used: a model only ever learns from seasons before the one it scores.

``game_outcome_model`` predicts home wins of the latest season from both teams' form going into the game.
``next_season_forecast`` says which teams will win more games in the season that has not begun.
``season_walk_forward`` repeats the improvement model for every season. Ridge regression needs nothing but sums of products,
and sums over earlier seasons add up, so one pass over the rows (one matrix per season) fits and scores all of its models.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.operators.form import FEATURES
from gridspark.operators.logistic import fit_logistic_newton, linear_predictor
from gridspark.operators.metrics import exact_auc
from gridspark.plans.games import matchup_form_features
from gridspark.plans.season import CURRENT_WINS, season_inputs, season_team_table_from, season_training_matrix, training_matrix_from
from gridspark.session import new_run_dir

MATCHUP_FEATURES = [f"{side}_{name}" for side in ("home", "away") for name in FEATURES]
WALK_FORWARD = "year BIGINT, train_rows BIGINT, test_rows BIGINT, mse DOUBLE, r2 DOUBLE, baseline_mse DOUBLE"


def score_latest_season(matchups: DataFrame, out_root: str) -> DataFrame:
    """Each game of the latest season with the probability of a home win, by a model of all earlier seasons.

    Games without a result take no part. Raises if the earlier seasons lack home wins or lack games without one. Coefficients and
    test metrics are written below ``out_root``.
    """
    spark = matchups.sparkSession
    played = matchups.where(F.col("home_points").isNotNull() & F.col("away_points").isNotNull())
    features = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in MATCHUP_FEATURES])
    home_win = (F.col("home_points") > F.col("away_points")).cast("bigint")
    path = os.path.join(out_root, "matchups")
    rows = played.select("game_id", "year", "week", "home_team", "away_team", home_win.alias("home_win"), features.alias("features"))
    rows.write.parquet(path)
    rows = spark.read.parquet(path).withColumn("x", array_to_vector("features"))

    latest = rows.agg(F.max("year")).first()[0]
    is_test = F.col("year").eqNullSafe(F.lit(latest))
    train, test = rows.where(~is_test), rows.where(is_test)
    if train.select("home_win").distinct().count() < 2:
        raise ValueError(f"The seasons before {latest} need both home wins and other results to fit a model")
    coefficients, intercept, _ = fit_logistic_newton(train, "x", "home_win")
    score = linear_predictor("x", coefficients, intercept)
    scored = test.withColumn("score", score).withColumn("probability", 1 / (1 + F.exp(-F.col("score"))))

    named = [("intercept", intercept), *zip(MATCHUP_FEATURES, map(float, coefficients))]
    spark.createDataFrame(named, "feature STRING, coefficient DOUBLE").write.parquet(os.path.join(out_root, "coefficients"))
    loss = F.log1p(F.exp(-F.abs("score"))) + F.greatest("score", F.lit(0.0)) - F.col("home_win") * F.col("score")
    right = ((F.col("probability") > 0.5).cast("int") == F.col("home_win")).cast("double")
    told = scored.agg(F.avg(right).alias("accuracy"), F.avg(loss).alias("log_loss"))
    told = told.withColumn("auc", F.lit(exact_auc(scored, "home_win", "probability")).cast("double"))
    told.write.parquet(os.path.join(out_root, "metrics"))
    return scored.select("game_id", "year", "week", "home_team", "away_team", "home_win", "probability")


def forecast_next_season(talent: DataFrame, player_returning: DataFrame, stats_season: DataFrame, records: DataFrame, out_root: str) -> DataFrame:
    """Per team, the probability that it wins more games in the coming season than in the last one.

    The coming season is the latest with returning production. Records of it, if there are any, are left out, so that they can't
    change the forecast. The model learns from all earlier pairs of seasons; raises if these lack teams that improved or teams that did
    not. The forecast and the coefficients are written below ``out_root``.
    """
    spark = talent.sparkSession
    coming = player_returning.agg(F.max("season")).first()[0]
    past = records.where(F.col("year") < F.lit(coming))
    table = season_team_table_from(talent, player_returning, stats_season, past, next_record="left")
    path = os.path.join(out_root, "teams")
    matrix = training_matrix_from(table.where(F.col("year") < F.lit(coming))).withColumnRenamed("__target", "next_wins")
    matrix.write.parquet(path)
    matrix = spark.read.parquet(path)
    last = F.col("year") == F.lit(coming) - 1
    train = matrix.where(~last & F.col("next_wins").isNotNull())
    if train.select("improvement").distinct().count() < 2:
        raise ValueError("The earlier seasons need both teams that improved and teams that did not to fit a model")

    names = sorted(train.first().features)
    x = array_to_vector(F.array(*[F.col("features")[n] for n in names]))
    coefficients, intercept, _ = fit_logistic_newton(train.withColumn("x", x), "x", "improvement")
    named = [("intercept", intercept), *zip(names, map(float, coefficients))]
    spark.createDataFrame(named, "feature STRING, coefficient DOUBLE").write.parquet(os.path.join(out_root, "coefficients"))

    forecast = matrix.where(last).withColumn("x", x).select(
        "school",
        F.lit(coming).cast("bigint").alias("season"),
        F.col("features")[CURRENT_WINS].cast("bigint").alias("wins"),
        (1 / (1 + F.exp(-linear_predictor("x", coefficients, intercept)))).alias("probability"),
    )
    forecast.write.parquet(os.path.join(out_root, "forecast"))
    return spark.read.parquet(os.path.join(out_root, "forecast"))


def season_moments(matrix: DataFrame, names: list[str], origin: list[float]) -> dict[int, np.ndarray]:
    """Per year the sums of all products of two entries of ``(1, features - origin, improvement)``, as a matrix."""
    size = len(names) + 2
    values = [F.col("features")[n] - F.lit(o) for n, o in zip(names, origin)]
    row = F.array(F.lit(1.0), *values, F.col("improvement").cast("double"))
    products = F.flatten(F.transform("v", lambda a, i: F.transform(F.slice("v", i + 1, F.lit(size) - i), lambda b: a * b)))
    sums = matrix.select("year", row.alias("v")).groupBy("year").agg(Summarizer.sum(array_to_vector(products)).alias("sums"))
    out = {}
    for r in sums.collect():
        half = np.zeros((size, size))
        half[np.triu_indices(size)] = r["sums"].toArray()
        out[r.year] = half + np.triu(half, 1).T
    return out


def ridge_residual(moments: np.ndarray, alpha: float) -> np.ndarray:
    """The ridge fit on z-scored features, as weights ``r`` such that ``r.(1, features, y)`` is what a row's prediction misses."""
    n, mean = moments[0, 0], moments[0, 1:-1] / moments[0, 0]
    mean_y = moments[0, -1] / n
    centred = moments[1:-1, 1:-1] - n * np.outer(mean, mean)
    spread = np.sqrt(np.maximum(np.diag(centred), 0.0) / n)
    spread[spread == 0] = 1.0
    with_y = (moments[1:-1, -1] - moments[0, 1:-1] * mean_y) / spread
    slopes = np.linalg.solve(centred / np.outer(spread, spread) + alpha * np.eye(len(mean)), with_y) / spread
    return np.concatenate([[slopes @ mean - mean_y], -slopes, [1.0]])


def walk_forward(matrix: DataFrame, alpha: float = 1.0) -> DataFrame:
    """Per season with an earlier one: the error of a ridge fit to all earlier seasons, and that of their mean label.

    ``matrix`` has ``year``, ``improvement`` and ``features``, a map with the same keys in every row. It is read several times.
    """
    spark = matrix.sparkSession
    first = matrix.select("features", "year").orderBy("year").first()
    if first is None:
        return spark.createDataFrame([], WALK_FORWARD)
    names = sorted(first.features)
    # Counted from the first season's least values, constant features are exactly 0, and large ones lose no digits.
    least = [F.min(F.col("features")[n]).alias(str(i)) for i, n in enumerate(names)]
    origin = list(matrix.where(F.col("year") == first.year).agg(*least).first())
    by_year = season_moments(matrix, names, origin)

    rows, earlier = [], None
    for year in sorted(by_year):
        test = by_year[year]
        if earlier is not None:
            n, residual = test[0, 0], ridge_residual(earlier, alpha)
            baseline = np.zeros(len(residual))
            baseline[[0, -1]] = -earlier[0, -1] / earlier[0, 0], 1.0
            missed = max(float(residual @ test @ residual), 0.0)
            total = test[-1, -1] - test[0, -1] * (test[0, -1] / n)
            r2 = 1 - missed / total if total > 0 else float(missed == 0)
            of_mean = float(baseline @ test @ baseline) / n
            rows.append((year, int(earlier[0, 0]), int(n), float(missed / n), float(r2), float(of_mean)))
        earlier = test if earlier is None else earlier + test
    return spark.createDataFrame(rows, WALK_FORWARD)


# Jobs of (spark, root).

def game_outcome_model(spark: SparkSession, root: str) -> DataFrame:
    """Home-win probabilities of the latest season's games, from a model of all earlier seasons."""
    return score_latest_season(matchup_form_features(spark, root), new_run_dir(spark, "game_outcome_model"))


def next_season_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Which teams will win more games in the coming season than in the last one."""
    return forecast_next_season(*season_inputs(spark, root), new_run_dir(spark, "next_season_forecast"))


def season_walk_forward(spark: SparkSession, root: str) -> DataFrame:
    """How well the improvement model, fitted to earlier seasons only, predicts each season."""
    path = os.path.join(new_run_dir(spark, "season_walk_forward"), "matrix")
    season_training_matrix(spark, root).write.parquet(path)
    return walk_forward(spark.read.parquet(path))
