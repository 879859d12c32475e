"""Ordinary least squares with intercept, exact also when features are collinear.

MLlib's normal-equation solver uses a Cholesky factorisation and, when the Gram matrix is singular
(collinear or constant features, or fewer rows than features), falls back to an iterative solver
that may stop far from a solution. Here the solution is taken from the normal equations directly:

1. one pass computes the feature and label means (``Summarizer.mean``);
2. a second pass sums the centred cross-products (upper triangle of ``(x - m)(x - m)^T`` and
   ``(x - m)(y - mean_y)``), also with ``Summarizer``;
3. the driver solves the (d x d) system by SVD least squares after scaling it to unit diagonal,
   which gives the minimum-norm solution when it is not unique and full precision when it is.

Only d^2 / 2 sums reach the driver, whatever the row count. Centring in a separate pass avoids the
cancellation of ``sum(x^2) - n * mean^2`` for features with large means (years, identifiers).
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_least_squares(train: DataFrame, features: str = "x", label: str = "label") -> tuple[np.ndarray, float]:
    """Coefficients and intercept minimising sum((y - b.x - c)^2) over ``train``."""
    data = train.select(vector_to_array(features).alias("xa"), F.col(label).cast("double").alias("y"))
    first = data.select(Summarizer.mean(array_to_vector("xa")).alias("m"), F.avg("y").alias("my"), F.count(F.lit(1)).alias("n")).first()
    if not first.n:
        raise ValueError("no training rows")
    m = first.m.toArray()
    my = float(first.my)
    d = len(m)
    mlit = F.array(*[F.lit(float(v)) for v in m])
    centred = data.select(
        F.zip_with("xa", mlit, lambda a, b: a - b).alias("xc"), (F.col("y") - F.lit(my)).alias("yc")
    )
    xy = F.transform("xc", lambda v: v * F.col("yc"))
    xx = F.flatten(F.transform("xc", lambda xi, i: F.transform(F.slice("xc", i + 1, F.lit(d) - i), lambda xj: xi * xj)))
    sums = centred.select(Summarizer.sum(array_to_vector(F.concat(xy, xx))).alias("s")).first().s.toArray()
    c = sums[:d]
    G = np.zeros((d, d))
    G[np.triu_indices(d)] = sums[d:]
    G = G + np.triu(G, 1).T
    scale = np.sqrt(np.diag(G))
    scale[scale == 0] = 1.0
    bs = np.linalg.lstsq(G / np.outer(scale, scale), c / scale, rcond=None)[0]
    b = bs / scale
    return b, my - float(m @ b)
