"""Model fitting on labelled points ``(label, features)``.

Features arrive as ``array<double>`` and are converted to ML vectors at the
estimator's edge.  Linear models match stated objectives exactly (no
intercept and no feature scaling where asked); the solver is Spark's.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import (LinearSVC, LogisticRegression, NaiveBayes,
                                       RandomForestClassifier)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.ml.regression import LinearRegression
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_vectors(points: DataFrame, features_col: str = "features",
                 out_col: str = "vec") -> DataFrame:
    return points.withColumn(out_col, array_to_vector(F.col(features_col)))


def weights_table(spark, weights, name: str = "weight") -> DataFrame:
    """``(feature, weight)`` rows for a model-sized weight vector."""
    return spark.createDataFrame([(i, float(w)) for i, w in enumerate(weights)],
                                 f"feature int, {name} double")


def fit_linear_svm(points: DataFrame, reg: float = 0.05, max_iter: int = 100,
                   tol: float = 1e-6, fit_intercept: bool = False):
    """Minimise mean hinge loss + reg/2 |w|^2 on unscaled features."""
    return LinearSVC(featuresCol="vec", labelCol="label", regParam=reg, maxIter=max_iter,
                     tol=tol, fitIntercept=fit_intercept, standardization=False
                     ).fit(with_vectors(points))


def fit_logistic(points: DataFrame, reg: float = 0.05, max_iter: int = 100,
                 tol: float = 1e-6, fit_intercept: bool = False,
                 standardization: bool = False, family: str = "binomial"):
    """Minimise mean log loss + reg/2 |w|^2 (binomial or multinomial)."""
    return LogisticRegression(featuresCol="vec", labelCol="label", regParam=reg,
                              elasticNetParam=0.0, maxIter=max_iter, tol=tol,
                              fitIntercept=fit_intercept, standardization=standardization,
                              family=family).fit(with_vectors(points))


def label_std(points: DataFrame) -> float:
    """The label scale Spark's normal-equation solver divides its L2
    penalty by: the population standard deviation of the label."""
    std = points.agg(F.stddev_pop("label")).first()[0]
    return float(std or 0.0)


def gram_matrix(points: DataFrame, width: int) -> np.ndarray:
    """X'X of the points' features: each task adds up one d x d matrix, and
    these are merged in a tree."""
    vectors = MLUtils.convertVectorColumnsFromML(with_vectors(points).select("vec"), "vec")
    return RowMatrix(vectors, numCols=width).computeGramianMatrix().toArray()


def require_full_rank(points: DataFrame, width: int) -> None:
    """Fail when X'X is singular, so unpenalised least squares has no
    unique solution (Spark's solver would otherwise fall back silently)."""
    g = gram_matrix(points, width)
    if np.linalg.matrix_rank(g) < width:
        raise ValueError("X'X is singular: least squares has no unique solution")


def fit_least_squares(points: DataFrame, l2: float = 0.0, fit_intercept: bool = False):
    """Minimise (1/2n) |Xw - y|^2 + l2/2 |w|^2 exactly, by Spark's normal
    equation solver (one distributed pass building X'X and X'y)."""
    scale = label_std(points) if l2 > 0 else 1.0
    return LinearRegression(featuresCol="vec", labelCol="label", solver="normal",
                            regParam=l2 * scale, elasticNetParam=0.0,
                            fitIntercept=fit_intercept, standardization=False
                            ).fit(with_vectors(points))


def fit_lasso(points: DataFrame, l1: float = 0.05, max_iter: int = 100, tol: float = 1e-6,
              fit_intercept: bool = False):
    """Minimise (1/2n) |Xw - y|^2 + l1 |w|_1 on unscaled features (OWL-QN)."""
    return LinearRegression(featuresCol="vec", labelCol="label", regParam=l1,
                            elasticNetParam=1.0, maxIter=max_iter, tol=tol,
                            fitIntercept=fit_intercept, standardization=False
                            ).fit(with_vectors(points))


def fit_elastic_net(points: DataFrame, reg: float, mix: float, fit_intercept: bool = True,
                    standardization: bool = True, max_iter: int = 100):
    """Linear regression with an L1/L2 mix (0 pure L2, 1 pure L1)."""
    return LinearRegression(featuresCol="vec", labelCol="label", regParam=reg,
                            elasticNetParam=mix, fitIntercept=fit_intercept,
                            standardization=standardization, maxIter=max_iter
                            ).fit(with_vectors(points))


def fit_naive_bayes(points: DataFrame, smoothing: float = 0.05):
    return NaiveBayes(featuresCol="vec", labelCol="label", smoothing=smoothing,
                      modelType="multinomial").fit(with_vectors(points))


def fit_random_forest(points: DataFrame, trees: int = 3, depth: int = 4, bins: int = 32,
                      seed: int = 42, subset: str = "sqrt"):
    return RandomForestClassifier(featuresCol="vec", labelCol="label", numTrees=trees,
                                  maxDepth=depth, maxBins=bins, impurity="gini",
                                  featureSubsetStrategy=subset, seed=seed
                                  ).fit(with_vectors(points))


def naive_bayes_table(points: DataFrame, smoothing: float = 0.05) -> DataFrame:
    """Multinomial naive Bayes as sums: one row per class with
    ln((n_c + L)/(N + C L)) and ln((S_cj + L)/(sum_j S_cj + d L)).

    One aggregation groups the points by class (map-side combined, so a
    dominant class is summed in parallel); the per-class table is tiny.  A
    negative feature value fails the job."""
    neg = F.exists("features", lambda v: v < 0)
    checked = points.withColumn(
        "features", F.when(neg, F.raise_error(F.lit("negative feature value in naive Bayes input")))
        .otherwise(F.col("features")))
    width = F.size("features")
    sums = (with_vectors(checked).groupBy("label")
            .agg(F.count(F.lit(1)).alias("n_c"), F.max(width).alias("d"),
                 Summarizer.sum(F.col("vec")).alias("s")))
    everything = Window.partitionBy()
    L = float(smoothing)
    table = (sums.withColumn("s", vector_to_array("s"))
             .withColumn("N", F.sum("n_c").over(everything))
             .withColumn("C", F.count(F.lit(1)).over(everything)))
    row_total = F.aggregate("s", F.lit(0.0), lambda a, v: a + v)
    return table.select(
        F.col("label").cast("double").alias("label"),
        F.log((F.col("n_c") + L) / (F.col("N") + F.col("C") * L)).alias("log_prior"),
        F.transform("s", lambda v: F.log((v + L) / (row_total + F.col("d") * L))).alias("log_likelihood"))


def score(model, points: DataFrame, keep: list[str], outputs: list[str] | None = None) -> DataFrame:
    """Apply a fitted model to points and keep its outputs next to the
    chosen input columns (features arrive as arrays)."""
    scored = model.transform(with_vectors(points))
    return scored.select(*keep, *(outputs or ["prediction"]))


def predict_linear(points: DataFrame, weights, intercept: float = 0.0,
                   features_col: str = "features") -> DataFrame:
    """Add ``margin`` = w.x + b with the weights inlined as constants."""
    w = F.array(*[F.lit(float(v)) for v in np.asarray(weights).ravel()])
    dot = F.aggregate(F.zip_with(F.col(features_col), w, lambda a, b: a * b), F.lit(0.0),
                      lambda acc, x: acc + x)
    return points.withColumn("margin", dot + F.lit(float(intercept)))
