"""Principal components of sparse rows against NumPy, and the card job that uses them."""

import numpy as np
import pyarrow as pa

from tessera.operators.linalg import sign_fixed
from tessera.operators.sparse import principal_axes, project_rows
from tessera.plans import cards
from tests.tables import write_table


def _expected(x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    values, vectors = np.linalg.eigh(np.cov(x, rowvar=False))
    return sign_fixed(vectors[:, ::-1][:, :k]), values[::-1][:k]


def test_sparse_dense_and_mixed_rows(spark):
    rng = np.random.default_rng(5)
    x = (rng.random((300, 90)) < 0.1) * rng.normal(size=(300, 90)) * np.linspace(3, 0.5, 90)
    x[7] = 0
    dense = [(i, None, r.tolist()) for i, r in enumerate(x)]
    sparse = [(i, np.flatnonzero(r).tolist(), r[np.flatnonzero(r)].tolist()) for i, r in enumerate(x)]
    axes, values = _expected(x, 3)
    for rows in (dense, sparse, dense[:150] + sparse[150:]):
        table = spark.createDataFrame(rows, "id long, indices array<int>, values array<double>").repartition(3)
        got, variances = principal_axes(table, 90)
        assert np.allclose(got, axes, atol=1e-7) and np.allclose(variances, values)
        placed = {r.id: r.projected for r in project_rows(table, got, "id").collect()}
        assert np.allclose([placed[i] for i in range(300)], x @ axes, atol=1e-6)


def test_more_components_than_features_and_no_rows(spark):
    schema = "indices array<int>, values array<double>"
    axes, _ = principal_axes(spark.createDataFrame([([0], [1.0]), ([1], [4.0]), (None, [2.0, 2.0])], schema), 2, k=5)
    assert axes.shape == (2, 2) and np.allclose(axes.T @ axes, np.eye(2))
    assert principal_axes(spark.createDataFrame([], schema), 4)[0].shape == (4, 0)


def test_card_visit_axes(spark, tmp_dir, sf001):
    ratings = spark.read.parquet(f"{sf001}/card_ratings.parquet").toPandas()
    seen = ratings.dropna(subset=["mchnt_cd"]).drop_duplicates(["card_no", "mchnt_cd"]).assign(one=1.0)
    x = seen.pivot(index="card_no", columns="mchnt_cd", values="one").fillna(0.0)
    expected = dict(zip(x.index, np.abs(x.to_numpy() @ _expected(x.to_numpy(), 3)[0]), strict=True))
    got = {r.card_no: np.abs(r.projected) for r in cards.card_visit_axes(spark, sf001).collect()}
    assert got.keys() == expected.keys() and all(np.allclose(got[c], expected[c], atol=1e-6) for c in got)

    write_table(tmp_dir, "card_ratings", pa.table({"card_no": pa.array([], pa.string()), "mchnt_cd": pa.array([], pa.string()), "rating": pa.array([], pa.float64())}))
    assert cards.card_visit_axes(spark, tmp_dir).collect() == []
