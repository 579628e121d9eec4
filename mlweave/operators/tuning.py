"""Model selection: k-fold cross-validation, a single train/validation
split, and fitting with per-call parameter overrides.

Folds and splits come from hashes of a row key, so they are reproducible
whatever the partitioning, and candidates are fitted in parallel threads
(each fit is itself a set of distributed jobs).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mlweave.functions.draws import uniform
from mlweave.operators.features import hashed_counts
from mlweave.operators.ordering import ordinal_positions

#: Rows that are ranked together when folds are dealt; they carry their vectors.
FOLD_ROWS = 20_000


def assign_folds(df: DataFrame, key: str, label_col: str, k: int, seed: int) -> DataFrame:
    """Add an int ``fold`` in [0, k): within each label, rows take the folds in
    turn, in the order of a seeded draw from their key, so that every fold
    holds its share of every label."""
    drawn = df.withColumn("_u", uniform(seed, F.col(key), stream=7))
    folded = drawn.limit(0).withColumn("fold", F.lit(0))
    for row in df.select(label_col).distinct().collect():  # the classes
        part = drawn.filter(F.col(label_col) == F.lit(row[0]))
        ranked = ordinal_positions(part, "_u", "_pos", order_cols=[key], rows_per_bucket=FOLD_ROWS)
        folded = folded.unionByName(ranked.withColumn("fold", (F.col("_pos") % k).cast("int")).drop("_pos"))
    return folded.drop("_u")


def text_logistic_pipeline(max_iter: int, reg: float, num_features: int = 10,
                           tokens_col: str = "tokens") -> tuple[Pipeline, HashingTF, LogisticRegression]:
    tf = HashingTF(inputCol=tokens_col, outputCol="tf", numFeatures=num_features)
    lr = LogisticRegression(featuresCol="tf", labelCol="label", maxIter=max_iter, regParam=reg)
    return Pipeline(stages=[tf, lr]), tf, lr


def with_hashed_counts(tokens: DataFrame, bucket_counts: list[int]) -> DataFrame:
    """Add term counts in n buckets as column ``tf_n``, for each n."""
    for n in bucket_counts:
        tokens = hashed_counts(tokens, n, out_col=f"tf_{n}")
    return tokens


def cross_validate_text(labelled: DataFrame, bucket_counts: list[int], regs: list[float],
                        folds: int = 5, max_iter: int = 10, seed: int = 11,
                        key: str = "doc_id", parallelism: int = 8):
    """Grid search by mean held-out AUC over folds; returns (cv_model,
    metrics rows [(num_features, reg, mean_auc, chosen)]).  ``labelled`` has
    the columns of :func:`with_hashed_counts`, which are kept for all fits."""
    columns = {f"tf_{n}": n for n in bucket_counts}
    lr = LogisticRegression(labelCol="label", maxIter=max_iter)
    grid = ParamGridBuilder().addGrid(lr.featuresCol, list(columns)).addGrid(lr.regParam, regs).build()
    folded = assign_folds(labelled.select(key, "label", *columns), key, "label", folds, seed).cache()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label",
                                              metricName="areaUnderROC", numBins=0)
    cv = CrossValidator(estimator=lr, estimatorParamMaps=grid, evaluator=evaluator,
                        numFolds=folds, foldCol="fold", seed=seed,
                        parallelism=parallelism)
    model = cv.fit(folded)
    folded.unpersist()
    metrics = list(model.avgMetrics)
    best = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
    rows = [(columns[pm[lr.featuresCol]], float(pm[lr.regParam]), float(m), i == best)
            for i, (pm, m) in enumerate(zip(grid, metrics))]
    return model, rows


def train_validation_search(train: DataFrame, validation: DataFrame, estimator: Estimator,
                            param_maps: list, parallelism: int = 8) -> list[float]:
    """Fit every candidate on ``train`` and return its RMSE on
    ``validation`` (candidates run in parallel threads)."""
    evaluator = RegressionEvaluator(predictionCol="prediction", labelCol="label",
                                    metricName="rmse")

    def score(pm):
        return float(evaluator.evaluate(estimator.fit(train, pm).transform(validation)))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(score, param_maps))


def regression_grid(regs, intercepts, mixes):
    lr = LinearRegression(featuresCol="vec", labelCol="label", standardization=True)
    grid = (ParamGridBuilder().addGrid(lr.regParam, regs)
            .addGrid(lr.fitIntercept, intercepts).addGrid(lr.elasticNetParam, mixes).build())
    return lr, grid


def choose_lowest(metrics: list[float]) -> int:
    """Index of the smallest metric, ties to the earlier candidate."""
    return min(range(len(metrics)), key=lambda i: (metrics[i], i))


def fit_with_overrides(estimator: Estimator, train: DataFrame, overrides: dict):
    """Fit with parameter values that apply to this call only; return the
    model and every parameter value it used, as ``(param, value)`` rows."""
    model = estimator.fit(train, overrides)
    used = [(p.name, repr(v)) for p, v in sorted(model.extractParamMap().items(),
                                                 key=lambda kv: kv[0].name)]
    return model, used
