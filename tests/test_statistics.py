"""Statistics and tests against known answers and brute-force values."""

import math

import numpy as np
import pytest

from mlweave.functions.distributions import chi2_sf
from mlweave.operators import stats


def test_chi2_tail_known_values():
    assert chi2_sf(3.0, 3) == pytest.approx(0.391625, abs=1e-6)
    assert chi2_sf(1.777415, 1) == pytest.approx(0.182467, abs=1e-6)
    assert chi2_sf(0.0, 0) == 1.0
    assert chi2_sf(2000.0, 2000) == pytest.approx(0.4957, abs=1e-3)
    assert chi2_sf(1e12, 10**12) == pytest.approx(0.5, abs=1e-6)
    for x in (1e-9, 0.3, 5.0, 80.0, 900.0):  # closed forms of one, two and four degrees
        assert chi2_sf(x, 1) == pytest.approx(math.erfc(math.sqrt(x / 2)), rel=1e-11)
        assert chi2_sf(x, 2) == pytest.approx(math.exp(-x / 2), rel=1e-11)
        assert chi2_sf(x, 4) == pytest.approx(math.exp(-x / 2) * (1 + x / 2), rel=1e-11)


def test_chisq_uniform_and_expected(spark):
    rows = [(1,)] * 1 + [(2,)] * 2 + [(3,)] * 1 + [(4,)] * 4 + [(None,)]
    df = spark.createDataFrame(rows, "category int")
    r = stats.chisq_uniform(df, "category").first()
    assert (r.n, r.df) == (8, 3)
    assert r.statistic == pytest.approx(3.0)
    assert r.p_value == pytest.approx(0.391625, abs=1e-6)
    r = stats.chisq_expected(df, "category", {1: 1.2, 2: 2.0, 3: 1.0, 4: 0.5}).first()
    assert r.statistic == pytest.approx(13.052083, abs=1e-5)
    assert r.p_value == pytest.approx(0.004525, abs=1e-6)


def test_chisq_expected_counts_missing_category_as_zero(spark):
    df = spark.createDataFrame([(1,), (1,), (2,)], "category int")
    r = stats.chisq_expected(df, "category", {1: 1.0, 2: 1.0, 3: 1.0}).first()
    assert r.statistic == pytest.approx((2 - 1) ** 2 + 0 + 1)


def test_chisq_independence_contingency(spark):
    # 2 x 2 table (43, 9 / 44, 4) spelled out as rows.
    rows = ([("a", 1)] * 43 + [("a", 2)] * 9 + [("b", 1)] * 44 + [("b", 2)] * 4
            + [(None, 1), ("a", None)])
    df = spark.createDataFrame(rows, "s string, c int")
    r = stats.chisq_independence(df, "s", "c").first()
    assert (r.n, r.df) == (100, 1)
    assert r.statistic == pytest.approx(1.777415, abs=1e-6)


def test_chisq_independence_empty_cell(spark):
    rows = [("a", 1)] * 5 + [("b", 2)] * 5 + [("b", 1)] * 5
    r = stats.chisq_independence(spark.createDataFrame(rows, "s string, c int"), "s", "c").first()
    o = np.array([[5, 0], [5, 5]], dtype=float)
    e = o.sum(1, keepdims=True) * o.sum(0, keepdims=True) / o.sum()
    assert r.statistic == pytest.approx(((o - e) ** 2 / e).sum())


def test_chisq_features_known_values(spark):
    df = spark.createDataFrame([(1.0, [1.0, 2.0, 3.0]), (0.0, [1.0, 2.0, 5.0])],
                               "label double, features array<double>")
    got = {r.feature: r for r in stats.chisq_features(df).collect()}
    assert got[1].statistic == 0 and got[1].df == 0 and got[1].p_value == 1.0
    assert got[3].statistic == pytest.approx(2.0) and got[3].df == 1
    assert got[3].p_value == pytest.approx(0.157299, abs=1e-6)


def test_column_summary_known_values(spark):
    pts = [[1.0, 2.0, 3.0], [1.0, 0.3, 2.5], [0.0, 1.2, 1.2], [3.0, 3.5, 3.0]]
    df = spark.createDataFrame([(v,) for v in pts], "values array<double>")
    got = {r.dim: r for r in stats.column_summary(df, "values", 3).collect()}
    assert [got[d].min for d in range(3)] == [0.0, 0.3, 1.2]
    assert [got[d].l1 for d in range(3)] == pytest.approx([5, 7, 9.7])
    assert [got[d].variance for d in range(3)] == pytest.approx([1.583333, 1.843333, 0.7225], abs=1e-6)
    assert [got[d].nonzeros for d in range(3)] == [3, 4, 4]


def test_correlation_matrix_known_values_and_constant(spark):
    pts = [[1.0, 2.0, 3.0, 7.0], [1.0, 0.3, 2.5, 7.0], [0.0, 1.2, 1.2, 7.0], [3.0, 3.5, 3.0, 7.0]]
    df = spark.createDataFrame([(v,) for v in pts], "features array<double>")
    got = {(r.i, r.j): r.corr for r in stats.correlation_matrix(df, "features", 4).collect()}
    assert got[(0, 1)] == pytest.approx(0.790216, abs=1e-6)
    assert got[(0, 2)] == pytest.approx(0.740180, abs=1e-6)
    assert got[(2, 1)] == pytest.approx(0.495361, abs=1e-6)
    assert got[(0, 0)] == 1.0 and got[(3, 3)] is None and got[(0, 3)] is None


def test_pearson_is_null_for_constant(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (float("nan"), 1.0)], "x double, y double")
    r = stats.pearson_corr(df, "x", "y").first()
    assert r.n == 2 and r.r is None


def test_ks_statistic_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    xs = np.concatenate([rng.normal(size=300), [1e6, -4.0]])
    df = spark.createDataFrame([(float(v),) for v in xs] + [(None,), (float("nan"),)], "x double")
    r = stats.ks_test_normal(df, "x").first()
    s = np.sort(xs)
    n = len(s)
    f = np.array([0.5 * math.erfc(-v / math.sqrt(2.0)) for v in s])
    d = max((np.arange(1, n + 1) / n - f).max(), (f - np.arange(0, n) / n).max())
    assert r.n == n
    assert r.statistic == pytest.approx(d, rel=1e-9)
    assert 0.0 <= r.p_value <= 1.0


def test_kernel_density(spark):
    xs = [0.0, 1.0, 3.0, float("nan")]
    df = spark.createDataFrame([(v,) for v in xs] + [(None,)], "x double")
    got = {r.point: r.density for r in stats.kernel_density(df, "x", [0.0, 2.0], 1.0).collect()}
    def phi(z):
        return math.exp(-z * z / 2) / math.sqrt(2 * math.pi)

    assert got[0.0] == pytest.approx((phi(0) + phi(1) + phi(3)) / 3)


def exact_ks_cdf(d, n):
    """P(D_n < d) by the Marsaglia-Tsang-Wang matrix method, with scaling."""
    k = int(math.floor(n * d)) + 1
    m = 2 * k - 1
    h = k - n * d
    H = np.zeros((m, m))
    for i in range(m):
        for j in range(m):
            if i - j + 1 >= 0:
                H[i, j] = 1.0
    for i in range(m):
        H[i, 0] -= h ** (i + 1)
        H[m - 1, i] -= h ** (m - i)
    if 2 * h - 1 > 0:
        H[m - 1, 0] += (2 * h - 1) ** m
    for i in range(m):
        for j in range(m):
            if i - j + 1 > 0:
                H[i, j] *= math.exp(-math.lgamma(i - j + 2))
    result, log_scale = np.eye(m), 0.0
    base, power = H.copy(), n
    base_scale = 0.0
    while power:
        if power & 1:
            result = result @ base
            log_scale += base_scale
            s = np.abs(result).max()
            result /= s
            log_scale += math.log(s)
        power >>= 1
        if power:
            base = base @ base
            base_scale *= 2
            s = np.abs(base).max()
            base /= s
            base_scale += math.log(s)
    log_p = math.log(result[k - 1, k - 1]) + log_scale + math.lgamma(n + 1) - n * math.log(n)
    return math.exp(log_p)


def test_ks_p_value_matches_exact_distribution(spark):
    rng = np.random.default_rng(11)
    for n, shift in ((500, 0.0), (3000, 0.05)):
        xs = rng.normal(size=n) + shift
        df = spark.createDataFrame([(float(v),) for v in xs], "x double")
        r = stats.ks_test_normal(df, "x").first()
        assert r.p_value == pytest.approx(1.0 - exact_ks_cdf(r.statistic, n), abs=1e-4)


def test_sparse_and_dense_features_give_the_same_tests(spark):
    import numpy as np
    rng = np.random.default_rng(5)
    dense = rng.integers(0, 4, size=(400, 6)) * (rng.random((400, 6)) < 0.5) / 2
    dense[:, 5] = 0
    labels = (dense[:, 0] > 0.5).astype(float) + rng.integers(0, 2, 400)
    rows = [(float(y), x.tolist(), (np.flatnonzero(x) + 1).tolist(), x[x != 0].tolist()) for x, y in zip(dense, labels)]
    points = spark.createDataFrame(rows, "label double, features array<double>, indices array<bigint>, values array<double>")
    sparse = {r["feature"]: r for r in stats.chisq_sparse_features(points, 6).collect()}
    assert sparse == {r["feature"]: r for r in stats.chisq_features(points).collect()} and len(sparse) == 6
    for k in range(6):
        o = np.array([[np.sum((dense[:, k] == v) & (labels == y)) for y in np.unique(labels)] for v in np.unique(dense[:, k])])
        e = o.sum(axis=1, keepdims=True) * o.sum(axis=0) / 400
        assert np.isclose(sparse[k + 1]["statistic"], ((o - e) ** 2 / e).sum()) and sparse[k + 1]["df"] == (len(o) - 1) * (o.shape[1] - 1)


def test_tail_of_large_samples_meets_the_exact_one(spark):
    from mlweave.functions.distributions import ks_sf
    exact = spark.sparkContext._jvm.org.apache.commons.math3.stat.inference.KolmogorovSmirnovTest()
    for n in (1000, 20_000):
        for t in (0.3, 0.6, 0.99, 1.01, 1.5, 2.2):
            assert abs(1 - exact.cdf(t / n ** 0.5, n) - ks_sf(t / n ** 0.5, n)) < 1e-4
    assert abs(ks_sf(1.3581 / 2 ** 16, 2 ** 32) - 0.05) < 1e-4  # the limit's 5 % point
    assert ks_sf(0.0, 2 ** 32) == 1 and ks_sf(1.0, 2 ** 32) == 0
