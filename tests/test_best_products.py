"""Exact search of each user's best products against scoring everything."""

import numpy as np

from mlweave.operators import recommend


def test_best_products_equal_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(recommend, "PRODUCTS_A_PASS", 2000)  # three passes
    rng = np.random.default_rng(3)
    products = np.round(rng.normal(size=(5000, 4)) * rng.exponential(size=(5000, 1)), 2)
    products[100:200] = products[0]  # ties
    users = np.round(rng.normal(size=(70, 4)), 2)
    users[5] = 0
    seen = [sorted(map(int, rng.choice(5100, size=n, replace=False))) for n in rng.integers(0, 300, size=69)] + [list(range(4995))]
    scores = users @ products.T
    want = {}
    for u in range(70):
        scores[u, [i for i in seen[u] if i < 5000]] = -np.inf
        order = np.lexsort((np.arange(5000), -np.round(scores[u], 9)))[:10]
        want[u] = [int(i) for i in order if scores[u, i] > -np.inf]
    found = recommend.best_products(
        spark.createDataFrame([(u, users[u].tolist(), seen[u]) for u in range(70)], "user int, features array<double>, seen array<int>"),
        spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(products)], "item int, features array<double>")).collect()
    got = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        got.setdefault(r["user"], []).append(r["item"])
    assert all(np.allclose(np.sort(scores[u, got[u]]), np.sort(scores[u, want[u]])) and len(got[u]) == len(want[u]) for u in range(70))
    assert len(want[69]) == 5 and got[5] == want[5]
