"""Model fits reach their stated objectives; closed forms match NumPy."""

import numpy as np
import pytest

from mlweave.operators import clustering, models


def points(spark, n=400, d=5, seed=0, binary=False):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, d))
    w = rng.normal(size=d)
    if binary:
        y = (x @ w + 0.5 * rng.normal(size=n) > 0).astype(float)
    else:
        y = x @ w + 0.3 * rng.normal(size=n)
    df = spark.createDataFrame([(float(a), [float(v) for v in b]) for a, b in zip(y, x)],
                               "label double, features array<double>")
    return df, x, y


def test_least_squares_and_ridge_closed_form(spark):
    df, x, y = points(spark)
    n = len(y)
    w = np.array(models.fit_least_squares(df).coefficients)
    assert np.allclose(w, np.linalg.solve(x.T @ x, x.T @ y), atol=1e-9)
    w = np.array(models.fit_least_squares(df, l2=0.05).coefficients)
    assert np.allclose(w, np.linalg.solve(x.T @ x / n + 0.05 * np.eye(x.shape[1]), x.T @ y / n),
                       atol=1e-7)


def test_lasso_optimality(spark):
    df, x, y = points(spark, seed=1)
    w = np.array(models.fit_lasso(df, 0.05, max_iter=1000, tol=1e-12).coefficients)
    g = x.T @ (y - x @ w) / len(y)
    for wj, gj in zip(w, g):
        if abs(wj) < 1e-9:
            assert abs(gj) <= 0.05 + 1e-6
        else:
            assert gj == pytest.approx(0.05 * np.sign(wj), abs=1e-6)


def test_logistic_gradient_vanishes(spark):
    df, x, y = points(spark, binary=True, seed=2)
    w = np.array(models.fit_logistic(df, 0.05, max_iter=200, tol=1e-10).coefficients)
    s = 2 * y - 1
    grad = -(x * (s / (1 + np.exp(s * (x @ w))))[:, None]).mean(0) + 0.05 * w
    assert np.linalg.norm(grad) < 1e-5


def test_svm_objective_near_minimum(spark):
    df, x, y = points(spark, binary=True, seed=3)
    s = 2 * y - 1
    w = np.array(models.fit_linear_svm(df, 0.05, max_iter=200, tol=1e-9).coefficients)

    def objective(v):
        return np.maximum(0, 1 - s * (x @ v)).mean() + 0.025 * v @ v

    v, best = w.copy(), objective(w)
    for k in range(20000):
        act = 1 - s * (x @ v) > 0
        g = -(x[act] * s[act][:, None]).sum(0) / len(y) + 0.05 * v
        v = v - 0.2 / np.sqrt(k + 1) * g
        best = min(best, objective(v))
    assert objective(w) <= 1.0001 * best


def test_naive_bayes_table_formula(spark):
    rows = [(0.0, [1.0, 0.0, 2.0]), (0.0, [3.0, 1.0, 0.0]), (1.0, [0.0, 5.0, 1.0]),
            (2.0, [1.0, 1.0, 1.0]), (2.0, [1.0, 1.0, 1.0])]
    df = spark.createDataFrame(rows, "label double, features array<double>")
    got = {r.label: r for r in models.naive_bayes_table(df, 0.05).collect()}
    lam = 0.05
    x = np.array([r[1] for r in rows])
    lab = np.array([r[0] for r in rows])
    for c in (0.0, 1.0, 2.0):
        s = x[lab == c].sum(0)
        assert got[c].log_prior == pytest.approx(np.log(((lab == c).sum() + lam) / (5 + 3 * lam)))
        assert got[c].log_likelihood == pytest.approx(list(np.log((s + lam) / (s.sum() + 3 * lam))))
    spark_nb = models.fit_naive_bayes(df, 0.05)
    assert np.allclose(spark_nb.theta.toArray()[0], got[0.0].log_likelihood)


def test_naive_bayes_rejects_negative(spark):
    df = spark.createDataFrame([(0.0, [1.0, -1.0])], "label double, features array<double>")
    with pytest.raises(Exception):
        models.naive_bayes_table(df).collect()


def test_kmeans_finds_blobs_and_cost(spark):
    rng = np.random.default_rng(5)
    a = rng.normal(0.1, 0.05, size=(50, 3))
    b = rng.normal(9.1, 0.05, size=(50, 3))
    df = spark.createDataFrame([([float(v) for v in p],) for p in np.vstack([a, b])],
                               "values array<double>")
    model = clustering.fit_kmeans(df, k=2, seed=1)
    centres = sorted([list(c) for c in model.clusterCenters()])
    assert np.allclose(centres[0], a.mean(0), atol=1e-6)
    report = clustering.cluster_report(df, centres).collect()
    cost = sum(((p - np.array(centres[0])) ** 2).sum() for p in a) + \
        sum(((p - np.array(centres[1])) ** 2).sum() for p in b)
    assert report[0].cost == pytest.approx(cost)
    assert sum(r.points for r in report) == 100


def test_singular_least_squares_fails(spark):
    rows = [(1.0, [1.0, 2.0]), (2.0, [2.0, 4.0]), (3.0, [3.0, 6.0])]
    df = spark.createDataFrame(rows, "label double, features array<double>")
    with pytest.raises(ValueError):
        models.require_full_rank(df, 2)
    ok = spark.createDataFrame([(1.0, [1.0, 0.0]), (2.0, [0.0, 1.0])], "label double, features array<double>")
    models.require_full_rank(ok, 2)


def test_gram_matrix_of_many_features(spark):
    import numpy as np
    x = np.random.default_rng(1).normal(size=(600, 500))
    points = spark.createDataFrame([(1.0, row.tolist()) for row in x], "label double, features array<double>").repartition(3)
    assert np.allclose(models.gram_matrix(points, 500), x.T @ x)
    models.require_full_rank(points, 500)
