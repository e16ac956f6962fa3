"""Clusters of integer vectors around centroids, found with bisecting planes.

The points nearer to centroid ``b`` than to centroid ``a`` lie beyond a plane whose normal and
threshold are integers. A vector goes through a tournament: the first centroid meets the
others in turn, each time one sign test against the plane of the pair removes the loser, and
a vector on the plane stays with the smaller number. With k centroids that takes k - 1 tests,
and only the winner's distance is ever computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.workspace import materialize, run_dir

#: Components beyond this are taken as this; their distances are at the end of the long range anyway.
LARGEST = 1 << 62
#: Below this size of component, all sums of a few thousand dimensions fit into 64 bits.
SMALL = 1 << 24
#: Vectors compared at once, so that the normals of their pairs fit into the processor's cache.
AT_ONCE = 1024


class Bisectors:
    """The planes between all pairs of centroids, with exact arithmetic of any size."""

    def __init__(self, centroids: list[list[int]]):
        self.small = all(-SMALL <= x <= SMALL for c in centroids for x in c)
        self.centroids = np.array(centroids, np.int64 if self.small else object)
        squares = (self.centroids * self.centroids).sum(1)
        self.normals = 2 * (self.centroids[None] - self.centroids[:, None])  # from the row's centroid to the column's
        self.thresholds = squares[None] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of each vector, and the squared distance to it."""
        if vectors.dtype != object and not (self.small and np.abs(vectors.astype(np.float64)).max(initial=0) <= SMALL):
            vectors = vectors.astype(object)
        winners, distances = np.zeros(len(vectors), np.int64), np.zeros(len(vectors), np.int64)
        for i in range(0, len(vectors), AT_ONCE):
            some, best = vectors[i : i + AT_ONCE], winners[i : i + AT_ONCE]
            for challenger in range(1, len(self.centroids)):
                beyond = (some * self.normals[best, challenger]).sum(1) > self.thresholds[best, challenger]
                best[beyond.astype(bool)] = challenger
            far = some - self.centroids[best]
            distances[i : i + AT_ONCE] = np.minimum((far * far).sum(1), (1 << 63) - 1)
        return winners, distances


def _whole_vectors(table: DataFrame, id_col: str, vector_col: str, dimensions: int, scale: int) -> DataFrame:
    """(``id``, ``vector``) of the rows whose vector is complete, each component as floor(scale * x)."""
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    known = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = lambda x: F.when(F.abs(x) * scale < float(LARGEST), F.floor(x * scale)).when(x > 0, F.lit(LARGEST)).otherwise(F.lit(-LARGEST))
    return (table.select(F.col(f"`{id_col}`").alias("id"), vector.alias("vector"))
            .where((F.size("vector") == dimensions) & F.forall("vector", known)).select("id", F.transform("vector", whole).alias("vector")))


def cluster_vectors(table: DataFrame, k: int, rounds: int, dimensions: int, scale: int = 256, seed: int = 0,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, DataFrame]:
    """Groups vectors around ``k`` centroids that move to the mean of their vectors ``rounds`` times.

    Takes the rows whose vector has exactly ``dimensions`` components, none of them null or not
    finite; others are left out. Components become floor(``scale`` * x), and means are rounded down, so that
    the result is the same on any number of machines. The first centroids are the vectors with the
    smallest SHA-256 of ``seed:id`` (a null id is empty text; repeated ids follow by vector); with fewer than
    ``k`` vectors there are fewer centroids. A centroid without vectors stays where it is.

    Returns the assignments (``id_col``, ``cluster``, ``distance``: squared) and the clusters (``cluster``, ``n_vectors``,
    ``inertia``: the sum of their distances, ``centroid``). An empty table gives no rows in both.
    Distances and sums beyond the range of a long are given as its largest value.
    """
    spark = table.sparkSession
    points = materialize(_whole_vectors(table, id_col, vector_col, dimensions, scale), run_dir(spark, "whole-vectors"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    centroids = [r.vector for r in points.orderBy(drawn, "vector").limit(k).collect()]
    vectors = lambda batch: batch.column("vector").flatten().to_numpy().reshape(-1, dimensions)

    def moved(centroids: list[list[int]]) -> list[list[int]]:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            planes, totals, sizes = Bisectors(centroids), np.zeros((len(centroids), dimensions), object), np.zeros(len(centroids), np.int64)
            for batch in batches:
                some = vectors(batch)
                winners, _ = planes.nearest(some)
                if np.abs(some.astype(np.float64)).max(initial=0) > SMALL:
                    some = some.astype(object)
                order = np.argsort(winners, kind="stable")
                found, first, n = np.unique(winners[order], return_index=True, return_counts=True)
                if len(found):
                    totals[found] += np.add.reduceat(some[order], first, axis=0)
                    sizes[found] += n
            rows = [(c, d, Decimal(int(totals[c, d])), int(sizes[c])) for c, d in product(np.flatnonzero(sizes).tolist(), range(dimensions))]
            if rows:
                types = [pa.int32(), pa.int32(), pa.decimal128(38, 0), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], ["cluster", "axis", "total", "n"])

        # One number for each centroid and dimension comes back, however many vectors there are.
        sums = (points.select("vector").mapInArrow(add_up, "cluster int, axis int, total decimal(38,0), n long")
                .groupBy("cluster", "axis").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect())
        after = [list(c) for c in centroids]
        for r in sums:
            after[r.cluster][r.axis] = int(r.total) // r.n
        return after

    for _ in range(rounds if centroids else 0):
        centroids = moved(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = Bisectors(centroids or [[0] * dimensions])
        for batch in batches:
            winners, distances = planes.nearest(vectors(batch))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(winners, pa.int32()), pa.array(distances, pa.int64())], ["id", "cluster", "distance"])

    id_type = points.schema["id"].dataType.simpleString()
    assigned = materialize(points.mapInArrow(assign, f"id {id_type}, cluster int, distance long"), run_dir(spark, "assigned-vectors"))
    places = spark.createDataFrame([(i, c) for i, c in enumerate(centroids)], "cluster int, centroid array<long>")
    clusters = places.join(assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_vectors"), as_long(F.sum(F.col("distance").cast("decimal(38,0)"))).alias("inertia")), "cluster", "left")
    return assigned.withColumnRenamed("id", id_col), clusters.select("cluster", F.coalesce("n_vectors", F.lit(0)).alias("n_vectors"), F.coalesce("inertia", F.lit(0)).alias("inertia"), "centroid")


def as_long(total: Column) -> Column:
    """A sum as a long, or the largest long if it is beyond."""
    return F.least(total, F.lit((1 << 63) - 1).cast("decimal(38,0)")).cast("long")
