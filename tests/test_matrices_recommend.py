"""Matrix tiling on known shapes; recommenders and ranking metrics."""

import numpy as np
import pytest

from mlweave.operators import evaluation, matrices, recommend


def test_blocks_and_shapes(spark):
    entries = spark.createDataFrame([(0, 0, 1.0), (0, 1, 3.0), (0, 1, 1.0), (2, 2049, 0.0)],
                                    "i bigint, j bigint, value double")
    cells = matrices.coordinate_entries(entries)
    assert matrices.coordinate_shape(entries).first().asDict() == \
        {"n_rows": 3, "n_cols": 2050, "entries": 3, "stored": 4}
    h, w = matrices.matrix_shape(cells)
    blocks = {(r.block_i, r.block_j): r for r in matrices.to_blocks(cells, 1024, 1024, h, w).collect()}
    assert set(blocks) == {(0, 0), (0, 2)}
    assert blocks[(0, 0)].n_rows == 3 and blocks[(0, 0)].n_cols == 1024
    assert blocks[(0, 2)].n_cols == 2 and blocks[(0, 2)].entries[0].j == 1
    assert [e.value for e in blocks[(0, 0)].entries] == [1.0, 4.0]
    unit = matrices.unit_blocks(cells).collect()
    assert len(unit) == 3 and all(r.n_rows == 1 and len(r.entries) == 1 for r in unit)
    rows = {r.i: r for r in matrices.indexed_rows(cells).collect()}
    assert rows[0].cols == [0, 1] and rows[0].vals == [1.0, 4.0]


def brute_ranking(ranked, relevant, k):
    top = ranked[:k]
    hits = [p in relevant for p in top]
    prec = sum(hits) / k
    if not relevant:
        return prec, 0.0, 0.0
    dcg = sum(1 / np.log2(i + 2) for i, h in enumerate(hits) if h)
    idcg = sum(1 / np.log2(i + 2) for i in range(min(k, len(relevant))))
    cum, ap = 0, 0.0
    for i, h in enumerate(hits):
        if h:
            cum += 1
            ap += cum / (i + 1)
    return prec, dcg / idcg, ap / len(relevant)


def test_ranking_metrics_brute_force(spark):
    cases = [(1, [5, 3, 9, 1], [3, 1, 7]), (2, [4], []), (3, list(range(20)), [19, 2]),
             (4, [], [1])]
    df = spark.createDataFrame(cases, "user_id bigint, ranked array<bigint>, liked array<bigint>")
    got = evaluation.ranking_metrics(df, "ranked", "liked", 10).first()
    want = np.array([brute_ranking(r, set(l), 10) for _, r, l in cases]).mean(0)
    assert [got.precision_at_10, got.ndcg_at_10, got.map] == pytest.approx(list(want))
    assert got.users == 4


def test_als_recovers_low_rank_and_maps_ids(spark):
    rng = np.random.default_rng(0)
    users = rng.normal(size=(40, 2))
    items = rng.normal(size=(30, 2))
    rows = [(4_000_000_000 + u, 7_000_000_000_000 + i, float(users[u] @ items[i]))
            for u in range(40) for i in range(30) if rng.random() < 0.7]
    df = spark.createDataFrame(rows, "user_id bigint, product_id bigint, rating double")
    fact, indexed = recommend.fit_als(df, "rating", rank=2, max_iter=15, reg=0.01, seed=3)
    scored = recommend.score_pairs(fact, indexed).select("user_id", "product_id", "rating", "prediction")
    got = scored.collect()
    assert len(got) == len(rows)
    err = np.sqrt(np.mean([(r.prediction - r.rating) ** 2 for r in got]))
    base = np.sqrt(np.mean([r.rating ** 2 for r in got]))
    assert err < 0.3 * base
    recs = recommend.recommend_top_k(fact, 10).collect()
    per_user = {}
    for r in recs:
        per_user.setdefault(r.user_id, []).append((r.rank, r.product_id, r.score))
    assert len(per_user) == 40
    for lst in per_user.values():
        lst.sort()
        assert [x[0] for x in lst] == list(range(1, 11))
        assert len({x[1] for x in lst}) == 10
        assert all(a[2] >= b[2] for a, b in zip(lst, lst[1:]))
        assert all(p >= 7_000_000_000_000 for _, p, _ in lst)


def test_top_by_user_ties_and_short_lists(spark):
    df = spark.createDataFrame([(1, 10, 5.0), (1, 11, 5.0), (1, 12, 1.0), (2, 3, 2.0)],
                               "user_id bigint, product_id bigint, total_count double")
    got = {r.user_id: r.ranked for r in recommend.top_by_user(df, "total_count", "product_id", 2).collect()}
    assert got == {1: [10, 11], 2: [3]}


def test_clamp(spark):
    df = spark.createDataFrame([(1.5,), (-2.0,), (0.25,), (float("nan"),), (None,)], "s double")
    got = [r.c for r in df.select(recommend.clamp_unit("s").alias("c")).collect()]
    assert got == [1.0, 0.0, 0.25, None, None]


def test_relevant_items_keep_users_without_likes(spark):
    df = spark.createDataFrame([(1, 10, 5.0), (1, 11, 2.5), (2, 12, 1.0), (1, 13, 3.0)],
                               "user_id bigint, product_id bigint, rating double")
    got = {r.user_id: r.liked for r in recommend.relevant_items(df).collect()}
    assert got == {1: [10, 13], 2: []}


def test_rating_helpers_and_scoring(spark):
    from mlweave.operators import models
    df = spark.createDataFrame([(1, 10, 5.0), (1, 10, 5.0), (2, 11, 2.5)],
                               "user_id bigint, product_id bigint, rating double")
    c = recommend.binarize_ratings(recommend.centre_ratings(df)).collect()
    assert [(r.centred, r.liked) for r in c] == [(2.5, 1.0), (2.5, 1.0), (0.0, 0.0)]
    assert recommend.rating_pairs(df).count() == 3
    assert recommend.rating_pairs(df, "rating").columns == ["user_id", "product_id", "rating"]
    pts = spark.createDataFrame([(0.0, [0.0, 1.0]), (1.0, [1.0, 0.0])] * 10,
                                "label double, features array<double>")
    model = models.fit_naive_bayes(pts)
    out = models.score(model, pts, ["label"]).collect()
    assert all(r.prediction == r.label for r in out)


def test_hard_prediction_auc_equals_pair_count(spark):
    rows = [(1.0, 1.0), (1.0, 0.0), (1.0, 1.0), (0.0, 0.0), (0.0, 1.0), (0.0, 0.0), (0.0, 0.0)]
    df = spark.createDataFrame(rows, "label double, hard double")
    pos = [h for y, h in rows if y == 1.0]
    neg = [h for y, h in rows if y == 0.0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    want = wins / (len(pos) * len(neg))
    assert evaluation.area_under_roc_hard(df, "hard", "label") == pytest.approx(want)
    assert evaluation.area_under_roc(df, "hard", "label") == pytest.approx(want)
