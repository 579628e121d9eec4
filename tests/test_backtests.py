"""Backtests and retraining against plain versions."""

import numpy as np
import pandas as pd

from mlweave.plans import common, recommend, streams
from mlweave.sources.tables import read_table
from mlweave.streaming.online import retrain_centres

CUT = pd.Timestamp("2026-05-01")


def test_rating_backtest_keeps_every_later_rating(spark, data_dir, tmp_path):
    found = recommend.rating_backtest(spark, data_dir, out_dir=str(tmp_path)).toPandas().set_index(["user_id", "product_id"])
    current = common.current_ratings(spark, data_dir).toPandas()
    current["centred"] = current["rating"] - 2.5
    earlier, later = current[current["rated_at"] < CUT], current[current["rated_at"] >= CUT].set_index(["user_id", "product_id"])
    assert len(found) == len(later) and found.index.is_unique
    found = found.loc[later.index]
    assert (found["centred"] == later["centred"]).all() and (found["liked"] == (later["centred"] > 0)).all()
    users, products = (later.index.get_level_values(k) for k in (0, 1))
    assert (found["known"] == (users.isin(earlier["user_id"]) & products.isin(earlier["product_id"]))).all()
    assert (found["prediction"].isna() == ~found["known"]).all()
    baseline = earlier.groupby("product_id")["centred"].mean().reindex(products)
    assert np.allclose(found["baseline"], baseline, equal_nan=True)
    report = {r["model"]: r for r in spark.read.parquet(str(tmp_path / "rating_backtest_report")).collect()}
    known = found[found["known"]]
    for name in ("prediction", "baseline"):
        assert np.isclose(report[name]["rmse"], np.sqrt(((known[name] - known["centred"]) ** 2).mean()), rtol=1e-5)


def test_next_products_against_plain_ranking(spark, data_dir):
    found = recommend.next_products_backtest(spark, data_dir).toPandas()
    usage = read_table(spark, data_dir, "usage").dropna(subset=["product_id"]).dropDuplicates(["usage_id"]).toPandas()
    earlier, later = usage[usage["day"] < CUT], usage[usage["day"] >= CUT]
    seen = earlier.groupby("user_id")["product_id"].agg(set)
    popular = earlier.groupby("product_id")["user_id"].nunique().reset_index().sort_values(["user_id", "product_id"], ascending=[False, True])
    order, catalogue = popular["product_id"].tolist(), set(popular["product_id"])
    totals = later.groupby(["user_id", "product_id"])["count"].sum()
    new = {}
    for (user, product), total in totals.items():
        if total > 0 and user in seen.index and product in catalogue - seen[user]:
            new.setdefault(user, set()).add(product)
    for model, rows in found.groupby("model"):
        assert set(rows["user_id"]) == set(new) and len(rows) == len(new)
        for row in rows.itertuples():
            user, listed = row.user_id, list(row.products)
            assert len(listed) == len(set(listed)) == min(10, len(catalogue - seen[user])) and not set(listed) & seen[user]
            if model == "popular":
                assert listed == [p for p in order if p not in seen[user]][:10]
            places = [r for r, p in enumerate(listed, 1) if p in new[user]]
            assert (row.hits, row.new_products) == (len(places), len(new[user]))
            assert np.isclose(row.ap, sum((i + 1) / r for i, r in enumerate(places)) / len(new[user]))


def test_retrained_centres_follow_plain_k_means(spark):
    rng = np.random.default_rng(2)
    points = np.concatenate([rng.normal(c, 1, size=(200, 3)) for c in (-4, 0, 5)])
    start = np.array([[-1.0, 0, 0], [1, 0, 0], [6, 6, 6], [90, 90, 90]])  # no point is nearest to the last
    centres = start
    for _ in range(20):
        near = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        moved = np.array([points[near == k].mean(axis=0) if (near == k).any() else centres[k] for k in range(4)])
        done, centres = np.linalg.norm(moved - centres, axis=1).max() <= 1e-4, moved
        if done:
            break
    table = spark.createDataFrame([(p.tolist(),) for p in points], "values array<double>").repartition(3)
    found, sizes, before, after = retrain_centres(table, start, 20, 1e-4)
    cost = lambda c: ((points[:, None] - c) ** 2).sum(axis=2).min(axis=1).sum()
    assert np.allclose(found, centres) and sizes.sum() == 600 and sizes[3] == 0
    assert np.isclose(before, cost(start)) and np.isclose(after, cost(centres))


def test_retraining_reports_every_point(spark, data_dir):
    rows = streams.kmeans_retrain_job(spark, data_dir).collect()
    points = common.vectors(spark, data_dir).rows.count() + streams.stream_vectors(spark, data_dir).filter("model = 'kmeans'").count()
    assert sum(r["points"] for r in rows) == points
    assert all(np.isclose(r["moved"], np.linalg.norm(np.subtract(r["center"], r["online_center"]))) and r["cost_after"] <= r["cost_before"] for r in rows)
