"""Model-selection jobs: a train/validation search for linear regression
and a logistic fit with per-call parameter overrides."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlweave.operators import models, tuning
from mlweave.plans import common

REG_PARAMS = [0.1, 0.01]
INTERCEPTS = [True, False]
MIXES = [0.0, 0.5, 1.0]


def regression_train_validation_job(spark: SparkSession, tables_dir: str, seed: int = 12345,
                                    inner_seed: int = 31, out_dir: str | None = None) -> DataFrame:
    """Hold out 10%, split the rest 80/20 into train and validation, rank
    the 12 candidates by validation RMSE, refit the best on the 90% and
    score the hold-out."""
    pts = common.split_part(common.lpsa_points(spark, tables_dir).rows, "line_id", 0.1, seed)
    pts = common.split_part(pts.withColumnRenamed("part", "outer"), "line_id", 0.2, inner_seed)
    pts = models.with_vectors(pts).cache()
    work = pts.filter("outer = 'train'")
    train, validation = work.filter("part = 'train'"), work.filter("part = 'test'")
    lr, grid = tuning.regression_grid(REG_PARAMS, INTERCEPTS, MIXES)
    rmses = tuning.train_validation_search(train, validation, lr, grid)
    best = tuning.choose_lowest(rmses)
    rows = [(float(pm[lr.regParam]), bool(pm[lr.fitIntercept]), float(pm[lr.elasticNetParam]),
             float(r), i == best) for i, (pm, r) in enumerate(zip(grid, rmses))]
    if out_dir:
        refit = lr.fit(work, grid[best])
        holdout = refit.transform(pts.filter("outer = 'test'")).select("line_id", "label", "prediction")
        common.write(holdout, out_dir, "holdout_predictions")
    pts.unpersist()
    return spark.createDataFrame(rows, "reg_param double, fit_intercept boolean, elastic_net double, "
                                       "validation_rmse double, chosen boolean")


def logistic_param_override_job(spark: SparkSession, tables_dir: str, seed: int = 37,
                                out_dir: str | None = None) -> DataFrame:
    """Logistic regression with intercept whose defaults are overridden for
    this fit only (30 iterations, L2 0.05, threshold 0.45), trained on 80%
    of the binary points; scores the other 20%.  With ``out_dir`` the
    parameter values the fit used are written too."""
    pts = models.with_vectors(common.split_part(common.svm_points(spark, tables_dir).rows,
                                                "line_id", 0.2, seed))
    lr = LogisticRegression(featuresCol="vec", labelCol="label")
    overrides = {lr.maxIter: 30, lr.regParam: 0.05, lr.threshold: 0.45}
    model, used = tuning.fit_with_overrides(lr, pts.filter("part = 'train'"), overrides)
    if out_dir:
        common.write(spark.createDataFrame(used, "param string, value string"), out_dir, "params_used")
    scored = model.transform(pts.filter("part = 'test'"))
    return scored.select("line_id", "label", vector_to_array("probability")[1].alias("probability"),
                         F.col("prediction").cast("double").alias("prediction"))
