"""Model evaluation on tables of predictions.

Metrics are aggregates over prediction rows; ranking metrics are computed
per user with array expressions (no Python), then averaged.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def area_under_roc(scored: DataFrame, score_col: str, label_col: str) -> float | None:
    """Area under the full ROC curve, tied scores forming one diagonal step
    (the Mann-Whitney statistic with ties counted one half).  Spark sorts the
    distinct scores in a distributed job; only the area returns."""
    data = scored.select(F.col(score_col).cast("double").alias("score"),
                         F.col(label_col).cast("double").alias("label"))
    counts = data.agg(F.sum(F.when(F.col("label") == 1.0, 1).otherwise(0)).alias("p"),
                      F.sum(F.when(F.col("label") == 1.0, 0).otherwise(1)).alias("n")).first()
    if not counts["p"] or not counts["n"]:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                              metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(data))


def area_under_roc_hard(scored: DataFrame, prediction_col: str, label_col: str) -> float | None:
    """Area under the ROC curve of 0/1 predictions in one aggregate: the
    curve has a single inner point, so the area is (TPR + TNR) / 2, which
    equals the pair count with ties as halves."""
    y, p = F.col(label_col) == 1.0, F.col(prediction_col) == 1.0
    row = scored.agg(F.count(F.when(y, 1)).alias("pos"), F.count(F.when(~y, 1)).alias("neg"),
                     F.count(F.when(y & p, 1)).alias("tp"),
                     F.count(F.when(~y & ~p, 1)).alias("tn")).first()
    if not row["pos"] or not row["neg"]:
        return None
    return 0.5 * row["tp"] / row["pos"] + 0.5 * row["tn"] / row["neg"]


def auc_table(scored: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """``(auc, positives, negatives)`` as a one-row table."""
    counts = scored.agg(
        F.count(F.when(F.col(label_col) == 1.0, 1)).alias("positives"),
        F.count(F.when(F.col(label_col) != 1.0, 1)).alias("negatives")).first()
    auc = area_under_roc(scored, score_col, label_col)
    return scored.sparkSession.createDataFrame(
        [(auc, int(counts["positives"]), int(counts["negatives"]))],
        "auc double, positives bigint, negatives bigint")


def multiclass_metrics(scored: DataFrame, prediction_col: str, label_col: str) -> DataFrame:
    """``(n, precision, recall, f1, weighted_f1)``.  Micro-averaged
    precision, recall and F1 all equal accuracy; weighted F1 weighs each
    label value's F1 by its share (a class never predicted has precision 0).
    The confusion table has at most classes^2 rows."""
    confusion = (scored.select(F.col(label_col).cast("double").alias("label"),
                               F.col(prediction_col).cast("double").alias("prediction"))
                 .groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("c")))
    by_label = confusion.groupBy("label").agg(
        F.sum("c").alias("actual"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("c")).otherwise(0)).alias("tp"))
    by_pred = (confusion.groupBy("prediction").agg(F.sum("c").alias("predicted"))
               .withColumnRenamed("prediction", "label"))
    per_class = by_label.join(by_pred, "label", "left").fillna(0, ["predicted"])
    precision = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(0.0)
    recall = F.col("tp") / F.col("actual")
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(0.0)
    agg = per_class.agg(F.sum("actual").alias("n"), F.sum("tp").alias("tp"),
                        F.sum(f1 * F.col("actual")).alias("wf1"))
    accuracy = F.col("tp") / F.col("n")
    return agg.select(F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), accuracy.alias("precision"),
                      accuracy.alias("recall"), accuracy.alias("f1"),
                      (F.col("wf1") / F.col("n")).alias("weighted_f1"))


def regression_metrics(scored: DataFrame, prediction_col: str, label_col: str) -> DataFrame:
    """``(n, rmse, explained_variance, mae)``; explained variance is
    mean((p - mean(y))^2) = var_pop(p) + (mean(p) - mean(y))^2."""
    p, y = F.col(prediction_col), F.col(label_col)
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg((p - y) ** 2)).alias("rmse"),
        (F.var_pop(p) + (F.avg(p) - F.avg(y)) ** 2).alias("explained_variance"),
        F.avg(F.abs(p - y)).alias("mae"))


def _inverse_log2(rank: Column) -> Column:
    return F.lit(1.0) / F.log2(rank + F.lit(1.0))


def ranking_scores(pairs: DataFrame, ranked_col: str, relevant_col: str, k: int) -> DataFrame:
    """Per row: ``precision``, ``ndcg`` and ``ap`` of a ranked list against a
    relevant set.  Precision divides by k even for shorter lists; an empty
    relevant set scores 0."""
    top = F.slice(F.col(ranked_col), 1, k)
    rel = F.col(relevant_col)
    hits = F.transform(top, lambda item: F.array_contains(rel, item))
    n_hits = F.size(F.filter(hits, lambda h: h))
    n_rel = F.size(rel)
    positions = F.sequence(F.lit(1), F.greatest(F.size(top), F.lit(1)))
    dcg = F.aggregate(positions, F.lit(0.0), lambda acc, r: acc + F.when(
        (r <= F.size(top)) & F.element_at(hits, r), _inverse_log2(r)).otherwise(0.0))
    ideal_positions = F.sequence(F.lit(1), F.greatest(F.least(F.lit(k), n_rel), F.lit(1)))
    idcg = F.aggregate(ideal_positions, F.lit(0.0), lambda acc, r: acc + _inverse_log2(r))
    ap_state = F.aggregate(
        positions, F.struct(F.lit(0).alias("h"), F.lit(0.0).alias("s")),
        lambda acc, r: F.when((r <= F.size(top)) & F.element_at(hits, r),
                              F.struct((acc["h"] + 1).alias("h"),
                                       (acc["s"] + (acc["h"] + 1) / r).alias("s"))).otherwise(acc))
    return pairs.select(
        "*",
        (n_hits / F.lit(float(k))).alias("precision"),
        F.when(n_rel > 0, dcg / idcg).otherwise(0.0).alias("ndcg"),
        F.when(n_rel > 0, ap_state["s"] / n_rel).otherwise(0.0).alias("ap"))


def ranking_metrics(pairs: DataFrame, ranked_col: str, relevant_col: str, k: int = 10) -> DataFrame:
    """Means over rows (users) of precision at k, NDCG at k and average
    precision: ``(precision_at_k, ndcg_at_k, map, users)``."""
    scores = ranking_scores(pairs, ranked_col, relevant_col, k)
    return scores.agg(F.avg("precision").alias(f"precision_at_{k}"),
                      F.avg("ndcg").alias(f"ndcg_at_{k}"), F.avg("ap").alias("map"),
                      F.count(F.lit(1)).alias("users"))
