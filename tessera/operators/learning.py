"""Gradient-descent classifiers and k-means on ``array<double>`` feature columns."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.vectors import squared_distance_literal
from tessera.operators.linalg import summed_vectors


def logistic_gradient(data: DataFrame, w: np.ndarray) -> np.ndarray:
    """mean((sigmoid(w.x) - y) * x) over ``data(x array<double>, y double)``.

    Each task folds its rows with NumPy; the weights travel inside the task's function,
    so the Spark plan is the same at every step and nothing is recompiled.
    """
    d = len(w)
    weights = np.asarray(w, dtype=float)

    def fold(batches):
        g = np.zeros(d + 1)
        for b in batches:
            if len(b) == 0:
                continue
            x = np.vstack(b["x"].to_numpy()).astype(float)
            y = b["y"].to_numpy(dtype=float)
            p = 1.0 / (1.0 + np.exp(-(x @ weights)))
            g[:d] += (p - y) @ x
            g[d] += len(b)
        return g

    total = summed_vectors(data, fold, d + 1)
    return total[:d] / total[d] if total[d] else np.zeros(d)


def logistic_gradient_descent(df: DataFrame, features: str, label: str, iterations: int = 10,
                              step: float = 1.0, tol: float = 1e-3, persist: bool = True) -> tuple[np.ndarray, int]:
    """Full-batch gradient descent on the logistic loss, no intercept or regularisation.

    w <- w - (step / sqrt(t)) * mean((sigmoid(w.x) - y) * x); one distributed pass per
    step. Stops early like the least-squares solver.
    """
    data = df.select(F.col(features).alias("x"), F.col(label).cast("double").alias("y"))
    if persist:
        data = data.persist()
    width = int(data.select(F.size("x")).first()[0])
    w = np.zeros(width)
    steps = 0
    try:
        for t in range(1, iterations + 1):
            g = logistic_gradient(data, w)
            new = w - (step / np.sqrt(t)) * g
            steps = t
            done = np.linalg.norm(new - w) < tol * max(np.linalg.norm(new), 1.0)
            w = new
            if done:
                break
    finally:
        if persist:
            data.unpersist()
    return w, steps


def nearest_center(features: str, centers: Sequence[Sequence[float]]) -> tuple[Column, Column]:
    """(index, squared distance) of the nearest centre; ties go to the lower index."""
    pairs = [F.struct(squared_distance_literal(features, c).alias("d2"), F.lit(i).alias("cluster"))
             for i, c in enumerate(centers)]
    best = F.least(*pairs) if len(pairs) > 1 else pairs[0]
    return best.getField("cluster").cast("int"), best.getField("d2")


def fit_kmeans(df: DataFrame, features: str, k: int, max_iter: int = 20, seed: int = 1,
               restarts: int = 5) -> np.ndarray:
    """Euclidean k-means centres (k-means|| start, Lloyd steps), best of several seeds.

    Centres are numbered by ascending coordinates (first coordinate, then the next).
    """
    from pyspark.ml.clustering import KMeans

    data = df.select(array_to_vector(features).alias("features")).persist()
    try:
        def fit(r):
            model = KMeans(k=k, maxIter=max_iter, seed=seed + r, tol=0.0).fit(data)
            return model.summary.trainingCost, r, model

        # Restarts are independent jobs; they run side by side, and the lowest cost wins
        # (the earliest seed on a tie).
        with ThreadPoolExecutor(max_workers=max(1, min(restarts, 4))) as pool:
            fits = list(pool.map(fit, range(restarts)))
        best = min(fits, key=lambda f: (f[0], f[1]))[2]
        centers = np.array([c for c in best.clusterCenters()])
    finally:
        data.unpersist()
    order = sorted(range(len(centers)), key=lambda i: tuple(centers[i]))
    return centers[order]


def as_array(col: str) -> Column:
    return vector_to_array(F.col(col))
