"""L2-penalised logistic regression fitted to its optimum by Newton's method.

The objective is ``0.5 ||b||^2 + C * sum(logloss(y, sigmoid(b.x + c)))`` with the intercept ``c``
unpenalised. On raw features (counts in the thousands next to shares below one) it is badly
conditioned, and first-order solvers need thousands of passes over the data to reach the optimum.
Newton's method is invariant to that scaling. Each step needs the loss, gradient and Hessian at the
current point, which are sums over rows: one distributed pass computes all of them at once with
MLlib's ``Summarizer`` over a per-row vector of (loss, gradient terms, upper-triangle Hessian
terms). Only that vector, of size about d^2 / 2 for d features, reaches the driver, where the
(d + 1) x (d + 1) Newton system is solved. A step that does not lower the objective is halved.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def linear_predictor(features: str, coefficients, intercept: float) -> Column:
    """``b.x + c`` for a vector column, evaluated in the JVM."""
    coefs = F.array(*[F.lit(float(v)) for v in coefficients])
    prods = F.zip_with(vector_to_array(features), coefs, lambda a, b: a * b)
    return F.aggregate(prods, F.lit(0.0), lambda acc, v: acc + v) + F.lit(float(intercept))


def _terms(data: DataFrame, features: str, b: np.ndarray, c: float, C: float) -> tuple[float, np.ndarray, np.ndarray]:
    """Objective, gradient and Hessian at (b, c), from one aggregation over ``data``."""
    d = len(b)
    eta = linear_predictor(features, b, c)
    y = F.col("__y")
    xe = F.concat(vector_to_array(features), F.array(F.lit(1.0)))
    rows = data.select(xe.alias("xe"), y, eta.alias("eta")).select(
        "xe",
        (F.log1p(F.exp(-F.abs("eta"))) + F.greatest("eta", F.lit(0.0)) - y * F.col("eta")).alias("loss"),
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("eta")))).alias("p"), y,
    )
    r = F.col("p") - y
    w = F.col("p") * (F.lit(1.0) - F.col("p"))
    grad = F.transform("xe", lambda v: v * r)
    n = d + 1
    hess = F.flatten(F.transform("xe", lambda xi, i: F.transform(F.slice("xe", i + 1, F.lit(n) - i), lambda xj: w * xi * xj)))
    vec = array_to_vector(F.concat(F.array("loss"), grad, hess))
    total = rows.select(Summarizer.sum(vec).alias("s")).first().s.toArray()
    obj = C * total[0] + 0.5 * float(b @ b)
    g = C * total[1:n + 1]
    g[:d] += b
    H = np.zeros((n, n))
    H[np.triu_indices(n)] = C * total[n + 1:]
    H = H + np.triu(H, 1).T
    H[np.arange(d), np.arange(d)] += 1.0
    return obj, g, H


def fit_logistic_newton(
    train: DataFrame, features: str = "x", label: str = "label", C: float = 1.0, tol: float = 1e-12, max_iter: int = 200
) -> tuple[np.ndarray, float, int]:
    """Coefficients, intercept and Newton iterations of the penalised logistic fit."""
    data = train.select(features, F.col(label).cast("double").alias("__y")).persist()
    d = len(data.first()[features])
    w = np.zeros(d + 1)
    obj, g, H = _terms(data, features, w[:d], w[d], C)
    it = 0
    for it in range(1, max_iter + 1):
        # H is positive definite (identity on the coefficients, C * sum(w) on the intercept); an
        # exact solve keeps the low-curvature directions that a truncated least-squares drops.
        try:
            step = np.linalg.solve(H, g)
        except np.linalg.LinAlgError:
            step = np.linalg.lstsq(H, g, rcond=None)[0]
        t = 1.0
        while True:
            cand = w - t * step
            c_obj, c_g, c_H = _terms(data, features, cand[:d], cand[d], C)
            if c_obj <= obj + 1e-13 * abs(obj) or t < 1e-10:
                break
            t /= 2
        small_step = np.max(np.abs(t * step)) <= 1e-10 * max(1.0, float(np.max(np.abs(cand))))
        flat = abs(obj - c_obj) <= tol * max(1.0, abs(c_obj))
        w, obj, g, H = cand, c_obj, c_g, c_H
        if small_step or (flat and np.max(np.abs(g)) <= 1e-8 * max(1.0, abs(obj))):
            break
    else:
        data.unpersist()
        raise RuntimeError(f"The logistic fit has not reached its optimum after {max_iter} steps")
    data.unpersist()
    return w[:d], float(w[d]), it
