"""Distributed sufficient statistics for least squares, PCA and SVD.

Each task folds its rows into partial sums with NumPy (n, sum of x, X^T X, X^T y,
y^T y). The partial sums are exploded by matrix cell and added up by Spark, so no
single task ever holds more than one d x d buffer, and only the final d x d result
(a model-sized value) reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_WIDTH = 4096


@dataclass
class Gram:
    n: int
    sum_x: np.ndarray
    xtx: np.ndarray
    xty: np.ndarray
    yty: float

    @property
    def mean(self) -> np.ndarray:
        return self.sum_x / self.n

    def covariance(self) -> np.ndarray:
        """Sample covariance (n - 1) of the features."""
        mu = self.mean
        return (self.xtx - self.n * np.outer(mu, mu)) / (self.n - 1)


def summed_vectors(df: DataFrame, fold, length: int) -> np.ndarray:
    """Adds up one vector per task.

    ``fold(batches)`` turns a task's Arrow batches (pandas frames of ``df``) into one
    NumPy vector of ``length`` partial sums. The vectors are exploded by position and
    summed by Spark, so no task holds more than one vector and only the total reaches
    the driver.
    """
    def per_task(batches):
        vec = np.asarray(fold(batches), dtype=float)
        yield pd.DataFrame({"pos": np.arange(len(vec), dtype=np.int64), "v": vec})

    schema = T.StructType([T.StructField("pos", T.LongType()), T.StructField("v", T.DoubleType())])
    sums = df.mapInPandas(per_task, schema).groupBy("pos").agg(F.sum("v").alias("v")).toPandas()
    out = np.zeros(length)
    out[sums["pos"].to_numpy()] = sums["v"].to_numpy()
    return out


def gram_statistics(df: DataFrame, features: str, label: str | None = None, width: int | None = None) -> Gram:
    """n, sum x, X^T X, X^T y and y^T y over all rows of an ``array<double>`` column."""
    if width is None:
        first = df.select(F.size(features)).first()
        if first is None:
            raise ValueError("no rows")
        width = int(first[0])
    if width > MAX_WIDTH:
        raise ValueError(f"feature width {width} exceeds {MAX_WIDTH}: the d x d statistics would not fit")
    d = width
    cols = [F.col(features).alias("x"), (F.col(label).cast("double") if label else F.lit(0.0)).alias("y")]

    def fold(batches):
        n = 0
        sx = np.zeros(d)
        xtx = np.zeros((d, d))
        xty = np.zeros(d)
        yty = 0.0
        for b in batches:
            if len(b) == 0:
                continue
            x = np.vstack(b["x"].to_numpy()).astype(float)
            y = b["y"].to_numpy(dtype=float)
            n += len(b)
            sx += x.sum(axis=0)
            xtx += x.T @ x
            xty += x.T @ y
            yty += float(y @ y)
        return np.concatenate([[float(n), yty], sx, xty, xtx.ravel()])

    vec = summed_vectors(df.select(*cols), fold, 2 + 2 * d + d * d)
    n = int(round(vec[0]))
    return Gram(n=n, yty=float(vec[1]), sum_x=vec[2:2 + d], xty=vec[2 + d:2 + 2 * d],
                xtx=vec[2 + 2 * d:].reshape(d, d))


def sign_fixed(vectors: np.ndarray) -> np.ndarray:
    """Flips each column so that its largest-magnitude entry is positive."""
    out = vectors.copy()
    for j in range(out.shape[1]):
        i = int(np.argmax(np.abs(out[:, j])))
        if out[i, j] < 0:
            out[:, j] = -out[:, j]
    return out


def principal_components(g: Gram, k: int):
    """Top-k eigenvectors of the sample covariance and their explained variance share."""
    vals, vecs = np.linalg.eigh(g.covariance())
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    vals = np.clip(vals, 0.0, None)
    share = vals / vals.sum()
    return sign_fixed(vecs[:, :k]), share[:k]


def right_singular(g: Gram, k: int, rel_cut: float = 1e-6):
    """Largest k singular values of the uncentred matrix and its right singular vectors."""
    vals, vecs = np.linalg.eigh(g.xtx)
    order = np.argsort(vals)[::-1]
    vals, vecs = np.clip(vals[order], 0.0, None), vecs[:, order]
    sigma = np.sqrt(vals)
    keep = [i for i in range(min(k, len(sigma))) if sigma[0] > 0 and sigma[i] >= rel_cut * sigma[0]]
    return sigma[keep], sign_fixed(vecs[:, keep])


def gradient_descent_least_squares(g: Gram, iterations: int = 100, step: float = 1.0, tol: float = 1e-3):
    """Full-batch gradient descent on the mean squared error, no intercept.

    w <- w - (step / sqrt(t)) * (X^T X w - X^T y) / n, stopping after the step whose
    change has norm below ``tol * max(|w|, 1)``. The gradient of the whole batch is an
    exact function of the Gram statistics, so each step costs O(d^2) on the driver.
    """
    w = np.zeros(len(g.xty))
    steps = 0
    for t in range(1, iterations + 1):
        grad = (g.xtx @ w - g.xty) / g.n
        new = w - (step / np.sqrt(t)) * grad
        steps = t
        done = np.linalg.norm(new - w) < tol * max(np.linalg.norm(new), 1.0)
        w = new
        if done:
            break
    return w, steps


def mean_squared_error(g: Gram, w: np.ndarray) -> float:
    """mean((w.x - y)^2) from the Gram statistics."""
    return float((w @ g.xtx @ w - 2.0 * w @ g.xty + g.yty) / g.n)
