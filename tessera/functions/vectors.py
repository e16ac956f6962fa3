"""Vector maths on ``array<double>`` columns, kept inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def literal_vector(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def dot(a: Column | str, b: Column | str) -> Column:
    """Inner product of two equally long arrays."""
    return F.aggregate(F.zip_with(_c(a), _c(b), lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def dot_literal(a: Column | str, weights: Sequence[float]) -> Column:
    """Inner product with a constant vector, written out term by term."""
    arr = _c(a)
    terms = [arr.getItem(i) * F.lit(float(w)) for i, w in enumerate(weights)]
    out = F.lit(0.0)
    for t in terms:
        out = out + t
    return out


def squared_distance_literal(a: Column | str, center: Sequence[float]) -> Column:
    arr = _c(a)
    out = F.lit(0.0)
    for i, c in enumerate(center):
        d = arr.getItem(i) - F.lit(float(c))
        out = out + d * d
    return out


def scale(a: Column | str, factor: Column) -> Column:
    return F.transform(_c(a), lambda x: x * factor)


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
