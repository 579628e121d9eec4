"""Model fitting and evaluation jobs over the parsed point tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlweave.operators import clustering, evaluation, models
from mlweave.plans import common

# Two fixed centres for the k-means cost report.
COST_CENTRES = [[0.0, 0.0, 0.0], [2.0, 2.0, 2.0]]


def _weights(spark, coefficients) -> DataFrame:
    return models.weights_table(spark, np.array(coefficients))


def least_squares_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordinary least squares without intercept; fails when X'X is singular."""
    pts = common.lpsa_points(spark, tables_dir).rows
    models.require_full_rank(pts, common.LPSA_WIDTH)
    return _weights(spark, models.fit_least_squares(pts).coefficients)


def ridge_fit(spark: SparkSession, tables_dir: str, reg: float = 0.05) -> DataFrame:
    """Ridge weights: (1/2n)|Xw - y|^2 + reg/2 |w|^2, no intercept, unscaled features."""
    pts = common.lpsa_points(spark, tables_dir).rows
    return _weights(spark, models.fit_least_squares(pts, l2=reg).coefficients)


def lasso_fit(spark: SparkSession, tables_dir: str, reg: float = 0.05) -> DataFrame:
    """Lasso weights: (1/2n)|Xw - y|^2 + reg |w|_1, no intercept, unscaled features."""
    pts = common.lpsa_points(spark, tables_dir).rows
    model = models.fit_lasso(pts, reg, max_iter=1000, tol=1e-12)
    w = np.array(model.coefficients)
    return _weights(spark, np.where(np.abs(w) < 1e-9, 0.0, w))


def elastic_net_fit(spark: SparkSession, tables_dir: str, reg: float = 0.1, mix: float = 0.5,
                    fit_intercept: bool = True) -> DataFrame:
    """Weights (and the intercept on every row) of an elastic-net fit with
    standardised features."""
    pts = common.lpsa_points(spark, tables_dir).rows
    model = models.fit_elastic_net(pts, reg, mix, fit_intercept)
    return _weights(spark, model.coefficients).withColumn("intercept", F.lit(float(model.intercept)))


def linear_svm_fit(spark: SparkSession, tables_dir: str, reg: float = 0.05) -> DataFrame:
    """Linear SVM weights: mean hinge loss + reg/2 |w|^2, no intercept."""
    pts = common.svm_points(spark, tables_dir).rows
    return _weights(spark, models.fit_linear_svm(pts, reg, max_iter=200, tol=1e-9).coefficients)


def logistic_binary_fit(spark: SparkSession, tables_dir: str, reg: float = 0.05) -> DataFrame:
    """Logistic weights: mean log loss + reg/2 |w|^2, no intercept."""
    pts = common.svm_points(spark, tables_dir).rows
    return _weights(spark, models.fit_logistic(pts, reg, max_iter=200, tol=1e-10).coefficients)


def logistic_multinomial_fit(spark: SparkSession, tables_dir: str, reg: float = 0.05) -> DataFrame:
    """``(label, feature, weight)`` of a softmax fit without intercept."""
    pts = common.libsvm_points(spark, tables_dir).rows
    model = models.fit_logistic(pts, reg, max_iter=100, family="multinomial")
    m = model.coefficientMatrix.toArray()
    rows = [(float(c), int(j), float(m[c, j])) for c in range(m.shape[0]) for j in range(m.shape[1])]
    return spark.createDataFrame(rows, "label double, feature int, weight double")


def random_forest_fit(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Feature importances of a 3-tree Gini forest (depth 4, 32 bins)."""
    pts = common.libsvm_points(spark, tables_dir).rows
    model = models.fit_random_forest(pts, seed=seed)
    imp = model.featureImportances.toArray()
    return spark.createDataFrame([(i, float(v), model.getNumTrees) for i, v in enumerate(imp)],
                                 "feature int, importance double, trees int")


def naive_bayes_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multinomial naive Bayes log priors and log likelihoods (smoothing 0.05)."""
    return models.naive_bayes_table(common.libsvm_points(spark, tables_dir).rows, 0.05)


def kmeans_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points, squared-distance cost and first-centre count for two fixed centres."""
    return clustering.kmeans_cost(common.vectors(spark, tables_dir).rows, COST_CENTRES)


def kmeans_report(spark: SparkSession, tables_dir: str, seed: int = 1) -> DataFrame:
    """Two k-means clusters: centres, sizes and the total squared distance."""
    vecs = common.vectors(spark, tables_dir).rows
    model = clustering.fit_kmeans(vecs, k=2, max_iter=20, tol=1e-4, seed=seed)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    return clustering.cluster_report(vecs, centres)


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC area of the first feature as a score for the binary labels."""
    pts = common.svm_points(spark, tables_dir).rows
    scored = pts.select("label", F.element_at("features", 1).alias("score"))
    return evaluation.auc_table(scored, "score", "label")


def multiclass_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Micro precision, recall, F1 and weighted F1 of a first-feature stand-in prediction."""
    pts = common.libsvm_points(spark, tables_dir).rows
    f = F.coalesce(F.try_element_at("features", F.lit(1)), F.lit(0.0))
    pred = F.when(f < 1.0 / 3.0, 0.0).when(f < 2.0 / 3.0, 1.0).otherwise(2.0)
    return evaluation.multiclass_metrics(pts.withColumn("prediction", pred), "prediction", "label")


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE, explained variance and MAE of the stand-in prediction 2.5 + first feature."""
    pts = common.lpsa_points(spark, tables_dir).rows
    scored = pts.withColumn("prediction", F.lit(2.5) + F.element_at("features", 1))
    return evaluation.regression_metrics(scored, "prediction", "label")


def binary_classifier_eval(spark: SparkSession, tables_dir: str, seed: int = 13,
                           out_dir: str | None = None) -> DataFrame:
    """Test AUC of a linear SVM and a logistic regression (no intercept,
    L2 0.05, 100 iterations) on a 70/30 split; with ``out_dir``
    the result and the lines that do not parse are written there."""
    parsed = common.svm_points(spark, tables_dir)
    common.write(parsed.rejects, out_dir, "svm_quarantine")
    pts = common.split_part(parsed.rows, "line_id", 0.3, seed).cache()
    train, test = pts.filter("part = 'train'"), pts.filter("part = 'test'")
    n_test = test.count()
    out = []
    svm = models.fit_linear_svm(train, 0.05, max_iter=100)
    scored = models.predict_linear(test, svm.coefficients)
    scored = scored.withColumn("hard", (F.col("margin") > 0).cast("double"))
    out.append(("svm", evaluation.area_under_roc_hard(scored, "hard", "label"),
                evaluation.area_under_roc(scored, "margin", "label"), n_test))
    lr = models.fit_logistic(train, 0.05, max_iter=100)
    scored = models.predict_linear(test, lr.coefficients)
    scored = scored.withColumn("prob", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin"))))
    scored = scored.withColumn("hard", (F.col("prob") > 0.5).cast("double"))
    out.append(("logistic", evaluation.area_under_roc_hard(scored, "hard", "label"),
                evaluation.area_under_roc(scored, "prob", "label"), n_test))
    pts.unpersist()
    result = spark.createDataFrame(out, "model string, auc_labels double, auc_scores double, test_rows bigint")
    common.write(result, out_dir, "binary_classifier_eval")
    return result


def multiclass_classifier_eval(spark: SparkSession, tables_dir: str, seed: int = 29,
                               out_dir: str | None = None) -> DataFrame:
    """Micro precision, recall and F1 of softmax regression, naive Bayes
    and a random forest on an 80/20 split; with ``out_dir`` the result
    and the lines that do not parse are written there."""
    parsed = common.libsvm_points(spark, tables_dir)
    common.write(parsed.rejects, out_dir, "libsvm_quarantine")
    pts = common.split_part(parsed.rows, "line_id", 0.2, seed).cache()
    train, test = pts.filter("part = 'train'"), pts.filter("part = 'test'")
    fitted = {
        "logistic": models.fit_logistic(train, 0.05, max_iter=100, family="multinomial"),
        "naive_bayes": models.fit_naive_bayes(train, 0.05),
        "random_forest": models.fit_random_forest(train, seed=seed),
    }
    rows = []
    test_vec = models.with_vectors(test)
    for name, model in fitted.items():
        m = evaluation.multiclass_metrics(model.transform(test_vec), "prediction", "label").first()
        rows.append((name, m.precision, m.recall, m.f1, int(m.n)))
    pts.unpersist()
    result = spark.createDataFrame(
        rows, "model string, precision double, recall double, f1 double, test_rows bigint")
    common.write(result, out_dir, "multiclass_classifier_eval")
    return result


def regression_eval(spark: SparkSession, tables_dir: str, seed: int = 12345,
                    out_dir: str | None = None) -> DataFrame:
    """Test RMSE and explained variance of least squares, lasso and ridge
    (no intercept, unscaled features) on a 90/10 split; with ``out_dir``
    the result and the lines that do not parse are written there."""
    parsed = common.lpsa_points(spark, tables_dir)
    common.write(parsed.rejects, out_dir, "lpsa_quarantine")
    pts = common.split_part(parsed.rows, "line_id", 0.1, seed).cache()
    train, test = pts.filter("part = 'train'"), pts.filter("part = 'test'")
    fitted = {
        "least_squares": models.fit_least_squares(train),
        "lasso": models.fit_lasso(train, 0.05, max_iter=100),
        "ridge": models.fit_least_squares(train, l2=0.05),
    }
    rows = []
    for name, model in fitted.items():
        scored = models.predict_linear(test, model.coefficients)
        m = evaluation.regression_metrics(scored, "margin", "label").first()
        rows.append((name, m.rmse, m.explained_variance, int(m.n)))
    pts.unpersist()
    result = spark.createDataFrame(
        rows, "model string, rmse double, explained_variance double, test_rows bigint")
    common.write(result, out_dir, "regression_eval")
    return result



# Reference SQL (DuckDB) for the jobs whose result SQL can state.
NAIVE_BAYES_MODEL_SQL = f"""
WITH pts AS ({common.LIBSVM_POINTS_SQL}),
cls AS (SELECT label, count(*) AS n_c FROM pts GROUP BY label),
tot AS (SELECT sum(n_c) AS n, count(*) AS c FROM cls),
f AS (SELECT label, unnest(range(len(features))) AS j, unnest(features) AS x FROM pts),
s AS (SELECT label, j, sum(x) AS s FROM f GROUP BY label, j),
r AS (SELECT label, sum(s) AS rs, count(*) AS d FROM s GROUP BY label)
SELECT cls.label, ln((n_c + 0.05) / (tot.n + tot.c * 0.05)) AS log_prior,
       list(ln((s.s + 0.05) / (r.rs + r.d * 0.05)) ORDER BY s.j) AS log_likelihood
FROM cls, tot, s, r
WHERE s.label = cls.label AND r.label = cls.label
GROUP BY cls.label, n_c, tot.n, tot.c
"""

KMEANS_COST_SQL = f"""
SELECT count(*) AS points, coalesce(sum(least(d0, d1)), 0.0) AS cost, count(*) FILTER (WHERE d0 <= d1) AS nearest_0
FROM (SELECT list_sum(list_transform("values", lambda x: x * x)) AS d0,
             list_sum(list_transform("values", lambda x: (x - 2.0) * (x - 2.0))) AS d1
      FROM ({common.VECTORS_SQL}))
"""

ROC_AUC_SQL = f"""
WITH p AS (SELECT label, features[1] AS s FROM ({common.SVM_POINTS_SQL})),
r AS (SELECT label, avg(rn) OVER (PARTITION BY s) AS midrank
      FROM (SELECT label, s, row_number() OVER (ORDER BY s) AS rn FROM p)),
c AS (SELECT count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg,
             sum(midrank) FILTER (WHERE label = 1) AS rank_sum FROM r)
SELECT CASE WHEN pos > 0 AND neg > 0
            THEN (rank_sum - pos * (pos + 1) / 2.0) / (pos * neg) END AS auc,
       pos AS positives, neg AS negatives
FROM c
"""

MULTICLASS_METRICS_SQL = f"""
WITH p AS (SELECT label, CASE WHEN f < 1.0 / 3 THEN 0.0 WHEN f < 2.0 / 3 THEN 1.0 ELSE 2.0 END AS pred
           FROM (SELECT label, coalesce(features[1], 0.0) AS f FROM ({common.LIBSVM_POINTS_SQL}))),
per AS (SELECT label AS c, count(*) AS actual, count(*) FILTER (WHERE pred = label) AS tp
        FROM p GROUP BY label),
pr AS (SELECT pred AS c, count(*) AS predicted FROM p GROUP BY pred),
m AS (SELECT per.*, coalesce(predicted, 0) AS predicted FROM per LEFT JOIN pr USING (c)),
f AS (SELECT *, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0.0 END AS prec,
             tp / actual AS rec FROM m)
SELECT sum(actual) AS n, sum(tp) / sum(actual) AS precision, sum(tp) / sum(actual) AS recall,
       sum(tp) / sum(actual) AS f1,
       sum(actual * CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0.0 END)
         / sum(actual) AS weighted_f1
FROM f
"""

REGRESSION_METRICS_SQL = f"""
WITH p AS (SELECT label AS y, 2.5 + features[1] AS p FROM ({common.LPSA_POINTS_SQL}))
SELECT count(*) AS n, sqrt(avg((p - y) * (p - y))) AS rmse,
       avg((p - (SELECT avg(y) FROM p)) * (p - (SELECT avg(y) FROM p))) AS explained_variance,
       avg(abs(p - y)) AS mae
FROM p
"""
