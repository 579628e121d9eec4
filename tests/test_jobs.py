"""Laws of the jobs whose output SQL cannot state, checked on the sf0.01
tables: sizes, optimality, round trips and consistency between jobs."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from mlweave.plans import (common, itemsets, loading, models, recommend, selection, statistics,
                           streams, text)
from mlweave.streaming.parsing import parse_training_lines


def test_lda_weights_cover_all_tokens(spark, data_dir):
    table = text.lda_topics_report(spark, data_dir)
    toks = text.tokenize_docs(spark, data_dir)
    words = toks.select(F.explode("tokens").alias("t")).filter("t != ''")
    n_tokens = words.count()
    vocab = words.distinct().count()
    agg = table.agg(F.count("*").alias("n"), F.sum("weight").alias("s"), F.min("weight").alias("m")).first()
    assert agg.n == 3 * vocab
    assert agg.m > 0
    assert agg.s == pytest.approx(n_tokens, rel=1e-6)


def test_kmeans_report_laws(spark, data_dir):
    rep = sorted(models.kmeans_report(spark, data_dir).collect(), key=lambda r: r.cluster)
    vecs = np.array([r["values"] for r in common.vectors(spark, data_dir).rows.collect()])
    centres = np.array([r.center for r in rep])
    d = ((vecs[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
    near = d.argmin(1)
    assert [r.points for r in rep] == [int((near == k).sum()) for k in range(2)]
    assert rep[0].cost == pytest.approx(d.min(1).sum(), rel=1e-9)
    for k in range(2):
        assert np.allclose(centres[k], vecs[near == k].mean(0), atol=1e-3)


def test_explicit_factorisation_laws(spark, data_dir):
    current = common.current_ratings(spark, data_dir)
    fit = recommend.als_explicit_fit(spark, data_dir)
    assert fit.count() == current.count()
    assert fit.select("user_id", "product_id").distinct().count() == fit.count()
    err = fit.agg(F.sqrt(F.avg((F.col("prediction") - F.col("centred")) ** 2)),
                  F.sqrt(F.avg(F.col("centred") ** 2))).first()
    assert err[0] < err[1]
    recs = recommend.recommend_top_k(spark, data_dir).collect()
    n_products = current.select("product_id").distinct().count()
    by_user = {}
    for r in recs:
        by_user.setdefault(r.user_id, []).append(r)
    assert len(by_user) == current.select("user_id").distinct().count()
    for lst in by_user.values():
        lst.sort(key=lambda r: r.rank)
        assert [r.rank for r in lst] == list(range(1, min(10, n_products) + 1))
        assert len({r.product_id for r in lst}) == len(lst)
        assert all(a.score >= b.score for a, b in zip(lst, lst[1:]))
        assert all(r.clamped == min(1.0, max(0.0, r.score)) for r in lst)


def test_implicit_report_keeps_every_pair(spark, data_dir):
    rep = recommend.implicit_recommender_report(spark, data_dir)
    totals = common.usage_totals(spark, data_dir).withColumnRenamed("total_count", "want")
    joined = rep.join(totals, ["user_id", "product_id"])
    assert rep.count() == totals.count() == joined.count()
    assert joined.filter(F.col("total_count") != F.col("want")).count() == 0


def test_model_selection_tables(spark, data_dir):
    cv = text.text_cross_validation_job(spark, data_dir).collect()
    assert [(r.num_features, r.reg_param) for r in cv] == \
        [(b, r) for b in (10, 100, 1000) for r in (0.1, 0.01)]
    best = max(range(len(cv)), key=lambda i: (cv[i].mean_auc, -i))
    assert [r.chosen for r in cv] == [i == best for i in range(len(cv))]
    tv = selection.regression_train_validation_job(spark, data_dir).collect()
    assert len(tv) == 12 and sum(r.chosen for r in tv) == 1
    low = min(range(12), key=lambda i: (tv[i].validation_rmse, i))
    assert tv[low].chosen


def test_param_override_threshold(spark, data_dir):
    got = selection.logistic_param_override_job(spark, data_dir).collect()
    assert got and all(r.prediction == (1.0 if r.probability > 0.45 else 0.0) for r in got)


def test_evaluation_jobs(spark, data_dir):
    b = {r.model: r for r in models.binary_classifier_eval(spark, data_dir).collect()}
    assert set(b) == {"svm", "logistic"}
    assert b["svm"].test_rows == b["logistic"].test_rows > 0
    assert all(0 <= r.auc_labels <= 1 and 0.5 < r.auc_scores <= 1 for r in b.values())
    m = models.multiclass_classifier_eval(spark, data_dir).collect()
    assert {r.model for r in m} == {"logistic", "naive_bayes", "random_forest"}
    assert len({r.test_rows for r in m}) == 1
    assert all(r.precision == r.recall == r.f1 for r in m)
    g = {r.model: r for r in models.regression_eval(spark, data_dir).collect()}
    assert set(g) == {"least_squares", "lasso", "ridge"}
    assert all(r.rmse > 0 for r in g.values())


def test_random_split_law(spark, data_dir):
    parts = loading.random_split_points(spark, data_dir).collect()
    n = len(parts)
    t = sum(1 for p in parts if p.part == "test")
    assert len({p.line_id for p in parts}) == n
    assert abs(t - 0.3 * n) <= 5 * math.sqrt(0.21 * n) + 1


def test_exported_text_reads_back_exactly(spark, data_dir):
    lines = loading.export_points_text(spark, data_dir)
    back = parse_training_lines(lines, 16, True).select("line_id", "label", "features")
    pts = common.svm_points(spark, data_dir).rows
    joined = back.join(pts.withColumnRenamed("label", "l").withColumnRenamed("features", "f"), "line_id")
    assert joined.count() == pts.count()
    assert joined.filter((F.col("label") != F.col("l")) | (F.col("features") != F.col("f"))).count() == 0
    assert lines.filter(F.col("line").contains(" ")).count() == 0


def test_hashed_counts_sum_to_tokens(spark, data_dir):
    counts = text.hashing_tf(spark, data_dir).groupBy("doc_id").agg(F.sum("count").alias("c"))
    toks = text.tokenize_docs(spark, data_dir).select("doc_id", F.size("tokens").alias("n"))
    joined = toks.filter("n > 0").join(counts, "doc_id", "left")
    assert joined.filter(F.col("c").isNull() | (F.col("c") != F.col("n"))).count() == 0


def test_exact_sample_counts(spark, data_dir):
    got = statistics.sample_by_key_exact(spark, data_dir)
    counts = {r.stratum: r["count"] for r in got.groupBy("stratum").count().collect()}
    obs = spark.read.parquet(f"{data_dir}/observations.parquet")
    sizes = {r.stratum: r["count"] for r in obs.groupBy("stratum").count().collect()}
    assert counts == {"north": math.ceil(0.2 * sizes["north"]), "south": math.ceil(0.3 * sizes["south"])}


def test_basket_rules_consistent_with_itemsets(spark, data_dir):
    ranked = {tuple(r.items): r for r in itemsets.basket_mining_report(spark, data_dir).collect()}
    rules = itemsets.association_rules(spark, data_dir).collect()
    for r in rules:
        z = tuple(sorted(list(r.antecedent) + [r.consequent]))
        assert ranked[z].freq == r.freq
        assert r.confidence == pytest.approx(r.freq / ranked[tuple(r.antecedent)].freq)
        assert r.confidence >= 0.8
    for items, row in ranked.items():
        for k in range(1, len(items)):
            for sub in itertools.combinations(items, k):
                assert sub in ranked
        assert row.rank == 1 + sum(1 for o in ranked.values() if o.freq > row.freq)


def test_online_history_restart_on_tables(spark, data_dir):
    full = streams.online_state_history(spark, data_dir)
    rows = full.collect()
    half = full.filter("batch_no <= 2")
    again = streams.online_state_history(spark, data_dir, prior_state=half).collect()

    def key(r):
        return (r.model, r.batch_no)

    assert [(r.model, r.file_name, r.points) for r in sorted(rows, key=key)] == \
        [(r.model, r.file_name, r.points) for r in sorted(again, key=key)]
    weights = streams.online_linear_weights(spark, data_dir).orderBy("feature").collect()
    last = max((r for r in rows if r.model == "linear"), key=lambda r: r.batch_no)
    assert np.allclose([w.weight for w in weights], last.weights)


def test_landed_quarantine_accounts_for_every_line(spark, data_dir):
    bad = loading.landed_line_quarantine(spark, data_dir)
    counts = {r.source: r["count"] for r in bad.groupBy("source").count().collect()}
    for source, rows in (("svm_lines", common.svm_points(spark, data_dir).rows),
                         ("lpsa_lines", common.lpsa_points(spark, data_dir).rows),
                         ("vector_lines", common.vectors(spark, data_dir).rows)):
        total = spark.read.parquet(f"{data_dir}/{source}.parquet").count()
        assert rows.count() + counts.get(source, 0) == total
    assert bad.filter(F.col("reason").isNull()).count() == 0


def test_stream_lines_split_into_points_vectors_and_quarantine(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/stream_lines.parquet")
    first = lines.groupBy("file_name").agg(F.min("file_time").alias("t"))
    kept = lines.join(first, "file_name").filter(F.col("file_time") == F.col("t")).count()
    n = (streams.stream_labeled_points(spark, data_dir).count()
         + streams.stream_vectors(spark, data_dir).count()
         + streams.stream_line_quarantine(spark, data_dir).count())
    assert n == kept


def test_current_ratings_merge_in_batches_and_rerun(spark, data_dir, tmp_path):
    from mlweave.sources import feedback
    ratings = spark.read.parquet(f"{data_dir}/ratings.parquet")
    whole = feedback.current_ratings(ratings)
    early = ratings.filter(F.col("rating_id") % 2 == 0)
    late = ratings.filter(F.col("rating_id") % 2 == 1)
    merged = feedback.merge_current_ratings(feedback.current_ratings(late), early)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, whole.collect()))
    out = str(tmp_path / "out")
    first = sorted(map(tuple, statistics.current_ratings(spark, data_dir, out_dir=out).collect()))
    second = sorted(map(tuple, statistics.current_ratings(spark, data_dir, out_dir=out).collect()))
    assert first == second == sorted(map(tuple, whole.collect()))
    versions = spark.read.parquet(f"{out}/current_ratings").select("version").distinct().count()
    assert versions == 1  # the second run changed nothing
    bad = spark.read.parquet(f"{out}/ratings_quarantine")
    assert bad.count() == bad.select("rating_id").distinct().count() > 0
