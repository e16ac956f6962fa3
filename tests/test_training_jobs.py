"""Statistics, learning and decomposition against literal fixtures and NumPy."""

import datetime as dt

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tessera.operators import linalg, stats
from tessera.operators.learning import fit_kmeans, logistic_gradient_descent
from tessera.plans import training as T
from tests.tables import T0, write_table

STAT_ROWS = np.random.default_rng(21).integers(-4, 9, size=(11, 3)).tolist()


def _arrays(spark, rows):
    return spark.createDataFrame([([float(x) for x in r],) for r in rows], "features array<double>")


def test_column_stats(spark):
    x, got = np.array(STAT_ROWS), {r.dim: r for r in stats.column_stats(_arrays(spark, STAT_ROWS), "features").collect()}
    for d in range(3):
        r, c = got[d + 1], x[:, d]
        assert np.allclose([r["max"], r["min"], r.variance, r.l1, r.l2], [c.max(), c.min(), c.var(ddof=1), abs(c).sum(), np.sqrt((c * c).sum())])


def test_correlations(spark):
    df = _arrays(spark, STAT_ROWS)
    for method in ("pearson", "spearman"):
        expected = pd.DataFrame(STAT_ROWS).corr(method=method).to_numpy()
        assert all(np.isclose(r["corr"], expected[r.i - 1, r.j - 1]) for r in stats.correlation_matrix(df, "features", method).collect())
    xy = spark.createDataFrame([(float(a), float(b)) for a, b, _ in STAT_ROWS], "x double, y double")
    assert np.isclose(stats.pair_correlation(xy, "x", "y").first()["corr"], np.corrcoef(np.array(STAT_ROWS).T)[0, 1])
    const = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0)], "x double, y double")
    assert stats.pair_correlation(const, "x", "y").first().corr is None


def test_chi_square(spark):
    counts = spark.createDataFrame([("a", 43), ("b", 9)], "c string, o long")
    r = stats.chi_square_goodness(counts, "c", "o", {"a": 44, "b": 4}).first()
    assert (round(r.statistic, 6), r.dof, round(r.p_value, 6)) == (5.482517, 1, 0.019208)
    assert stats.chi2_upper_tail(3.841459, 1) == pytest.approx(0.05, abs=1e-6)
    assert stats.chi2_upper_tail(18.307038, 10) == pytest.approx(0.05, abs=1e-6)


def test_kmeans_fixture(spark):
    pts = _arrays(spark, [[v, v, v] for v in (0.0, 0.1, 0.2, 9.0, 9.1, 9.2)])
    centers = fit_kmeans(pts, "features", 2)
    assert np.allclose(centers, [[0.1] * 3, [9.1] * 3])


def test_decompositions(spark):
    rows = np.random.default_rng(22).normal(size=(9, 4))
    g = linalg.gram_statistics(_arrays(spark, rows.tolist()), "features")
    sigma, v = linalg.right_singular(g, 4)
    assert np.allclose(sigma, np.linalg.svd(rows, compute_uv=False))
    _, share = linalg.principal_components(g, 2)
    spread = np.linalg.eigvalsh(np.cov(rows.T))[::-1]
    assert np.allclose(share, spread[:2] / spread.sum())
    deficient = np.column_stack([rows[:, 0], rows[:, 0] * 2, rows[:, 1]])  # one column adds nothing
    sigma, _ = linalg.right_singular(linalg.gram_statistics(_arrays(spark, deficient.tolist()), "features"), 3)
    assert np.allclose(sigma, np.linalg.svd(deficient, compute_uv=False)[:2])


def _training_events(data_dir, rng, n=300):
    rows = {"arrived": [], "topic": [], "line": []}
    w = rng.normal(size=100)
    for i in range(n):
        x = rng.normal(size=100)
        rows["arrived"].append(T0 + dt.timedelta(seconds=2 * i))
        rows["topic"].append("linear")
        rows["line"].append(f"{x @ w + rng.normal():.4f}\t" + ",".join(f"{v:.4f}" for v in x))
    for i, c in enumerate(rng.integers(0, 3, size=90)):
        p = rng.normal(loc=[5 * c, c, 2 * c, 1], scale=0.3)
        rows["arrived"].append(T0 + dt.timedelta(seconds=3 * i))
        rows["topic"].append("iris")
        rows["line"].append(",".join(f"{v:.4f}" for v in p) + f",{c}")
    # Odd lines: empty, cut off, wrong layout.
    for line in ["", "1.0\t2.0,3.", "1,2,3,4", "1,2,3,4,x", "5\t" + ",".join(["1"] * 99)]:
        rows["arrived"].append(T0)
        rows["topic"].append("linear" if "\t" in line or not line else "iris")
        rows["line"].append(line)
    schema = pa.schema([("arrived", pa.timestamp("us")), ("topic", pa.string()), ("line", pa.string())])
    write_table(data_dir, "training_events", pa.Table.from_pydict(rows, schema=schema))


def _parsed(lines, topic):
    out = []
    for line in lines:
        if topic == "iris":
            p = line.split(",")
            try:
                v = [float(x) for x in p]
            except ValueError:
                continue
            if len(v) == 5:
                out.append((v[-1], v[:4]))
        else:
            p = line.split("\t")
            if len(p) != 2:
                continue
            try:
                y, x = float(p[0]), [float(v) for v in p[1].split(",")]
            except ValueError:
                continue
            if len(x) == 100:
                out.append((y, x))
    return out


def test_feed_jobs_against_numpy(spark, tmp_dir):
    rng = np.random.default_rng(7)
    _training_events(tmp_dir, rng)
    import pyarrow.parquet as pq
    ev = pq.read_table(f"{tmp_dir}/training_events.parquet").to_pandas()
    lin = _parsed(ev[ev.topic == "linear"].line, "linear")
    iris = _parsed(ev[ev.topic == "iris"].line, "iris")
    assert T.training_feed_parse(spark, tmp_dir).count() == len(lin) + len(iris)

    y = np.array([r[0] for r in lin])
    a = np.array([r[1] for r in lin])
    w = np.zeros(100)
    for t in range(1, 101):
        new = w - (1 / np.sqrt(t)) * ((a @ w - y) @ a) / len(y)
        done = np.linalg.norm(new - w) < 1e-3 * max(np.linalg.norm(new), 1)
        w = new
        if done:
            break
    got = np.array([r.weight for r in T.gd_linear_regression(spark, tmp_dir).orderBy("feature").collect()])
    assert np.allclose(got, w, atol=1e-8)

    vals, vecs = np.linalg.eigh(np.cov(a.T))
    top = vecs[:, np.argsort(vals)[::-1][:3]]
    for r in T.principal_components(spark, tmp_dir).collect():
        v = top[:, r.component - 1]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert np.allclose(r.vector, v, atol=1e-8)
    proj = sorted(tuple(np.round(r.projected, 6)) for r in T.pca_projection(spark, tmp_dir).collect())
    assert len(proj) == len(lin)
    sv = [r.sigma for r in T.truncated_svd(spark, tmp_dir).collect()]
    assert np.allclose(sv, np.linalg.svd(a, compute_uv=False)[:5])

    x = np.array([r[1] for r in iris])
    stats_ = {r.dim: r for r in T.feature_column_stats(spark, tmp_dir).collect()}
    assert all(abs(stats_[d + 1].mean - x[:, d].mean()) < 1e-9 for d in range(4))
    clusters = T.kmeans_clusters(spark, tmp_dir, k=3).collect()
    assert sum(c["size"] for c in clusters) == len(x)
    centers = np.array([c.center for c in clusters])
    near = np.argmin(((x[:, None, :] - centers[None]) ** 2).sum(axis=2), axis=1)
    assert np.allclose(centers, [x[near == j].mean(axis=0) for j in range(3)], rtol=1e-6)
    cost = T.kmeans_cost(spark, tmp_dir, centers=centers.tolist()).first()
    assert cost.n_points == len(x) and abs(cost.cost - sum(c.cost for c in clusters)) < 1e-6


def test_logistic_descent_against_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 5))
    y = (x @ np.array([1, -2, 0.5, 0, 1]) + rng.normal(size=200) > 0).astype(float)
    df = spark.createDataFrame([(x[i].tolist(), float(y[i])) for i in range(200)], "f array<double>, y double")
    got, _ = logistic_gradient_descent(df, "f", "y", iterations=10)
    w = np.zeros(5)
    for t in range(1, 11):
        new = w - (1 / np.sqrt(t)) * ((1 / (1 + np.exp(-(x @ w))) - y) @ x) / 200
        done = np.linalg.norm(new - w) < 1e-3 * max(np.linalg.norm(new), 1)
        w = new
        if done:
            break
    assert np.allclose(got, w, atol=1e-10)


def test_statistics_with_too_few_rows(spark):
    one = _arrays(spark, [[1.0, 2.0]])
    rows = stats.correlation_matrix(one, "features", width=2).collect()
    assert len(rows) == 4 and all(r.corr is None for r in rows)
    empty = spark.createDataFrame([], "features array<double>")
    st = stats.column_stats(empty, "features", width=3).collect()
    assert sorted((r.dim, r.n) for r in st) == [(1, 0), (2, 0), (3, 0)]
    assert stats.column_stats(one, "features", width=2).where("dim = 1").first().variance is None
