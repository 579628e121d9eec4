"""Replaying a landed stream table as ordered batches.

A landed stream table has one row per line of an arrived file:
``line_id, model, role, file_name, file_time, line_no, line``.  Each file is
one batch, in order of arrival time then name; a file name seen before is a
replay and is skipped.  Lines are parsed once into a table, and executors keep
the training points as NumPy blocks.  The model then learns file by file, a run
of neighbouring files per job; scoring is one join.

Learning is sequential by nature.  The caller keeps one row per file, its place
and the model after it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mlweave.sources.tables import stored
from mlweave.streaming import online
from mlweave.streaming.parsing import parse_lines

CONFIGS = {
    "linear": online.SGDConfig(width=8, loss="squared", reg=0.0),
    "logistic": online.SGDConfig(width=16, loss="logistic", reg=0.05),
}


def first_arrivals(lines: DataFrame) -> DataFrame:
    """Rows of each file name's first arrival; later arrivals are replays."""
    first = lines.groupBy("file_name").agg(F.min("file_time").alias("_t0"))
    return (lines.join(first, "file_name").filter(F.col("file_time") == F.col("_t0"))
            .drop("_t0"))


def width_of(model_col: str = "model"):
    m = F.col(model_col)
    return F.when(m == "linear", 8).when(m == "logistic", 16).when(m == "kmeans", 3)


def parsed_stream(lines: DataFrame) -> DataFrame:
    """Every line of the files' first arrivals, read as its model and role
    expect: the landed columns with ``label`` (training points of the linear
    and logistic models), ``values`` and ``reason`` (null for valid lines).

    Lines are short but slow to parse, so they are spread over all cores first,
    however few files they were stored in."""
    known = F.col("role").isin("train", "test") & F.col("model").isin("linear", "logistic", "kmeans")
    labelled = (F.col("role") == "train") & (F.col("model") != "kmeans")
    spread = first_arrivals(lines.filter(known)).repartition("line_id", "line")
    return parse_lines(spread, width_of(), labelled, F.col("model") == "logistic")


def labeled_stream_points(parsed: DataFrame) -> DataFrame:
    """Valid training points of the linear and logistic models:
    ``line_id, model, file_name, label, features``."""
    return parsed.filter((F.col("role") == "train") & (F.col("model") != "kmeans") & F.col("reason").isNull()).select(
        "line_id", "model", "file_name", "label", F.col("values").alias("features"))


def vector_stream_points(parsed: DataFrame) -> DataFrame:
    """Valid test vectors of every model and training vectors of k-means:
    ``line_id, model, role, file_name, values``."""
    return parsed.filter(((F.col("role") == "test") | (F.col("model") == "kmeans")) & F.col("reason").isNull()).select(
        "line_id", "model", "role", "file_name", "values")


def stream_rejects(parsed: DataFrame) -> DataFrame:
    """Lines that do not parse as their model and role expect, with the reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "line_id", "model", "file_name", "line_no", "line", "reason")


@dataclass
class ReplayResult:
    state: DataFrame         # model, file_name, batch_no, points, weights
    predictions: DataFrame   # test rows with their model's output
    rejects: DataFrame       # lines that do not parse
    points: DataFrame | None = None  # training points, as of labeled_stream_points


def _by_file(lines: DataFrame, model: str) -> tuple[DataFrame, list]:
    """The model's parsed lines, and its files in order with their numbers of
    valid lines."""
    parsed = stored(parsed_stream(lines.filter(F.col("model") == model)))
    files = (parsed.groupBy("file_name", "role")
             .agg(F.min("file_time").alias("t0"), F.count(F.when(F.col("reason").isNull(), 1)).alias("points"))
             .orderBy("t0", "file_name").collect())
    return parsed, files


def _file_table(spark: SparkSession, names: list[str], arrays: list, depth: int = 1) -> DataFrame:
    """``(file_name, w)``: a local table whose size Spark knows, so that it
    alone decides whether to broadcast it."""
    kind = pa.float64()
    for _ in range(depth):
        kind = pa.list_(kind)
    return spark.createDataFrame(pa.table({"file_name": pa.array(names, pa.string()), "w": pa.array(arrays, kind)}))


def _on_arrival(files: list, learned: set[str], start, after: list) -> tuple[list[str], list]:
    """Names of the test files, and the model that each finds: ``start`` or the one
    after the last file before it with a role in ``learned``."""
    names, found, model, models = [], [], start, iter(after)
    for file in files:
        if file["role"] == "test":
            names.append(file["file_name"])
            found.append(model)
        if file["role"] in learned:
            model = next(models)
    return names, found


def replay_online_regression(lines: DataFrame, model: str, prior_state: DataFrame | None = None,
                             initial_weights=None, keep: Callable[[list[tuple]], None] | None = None) -> ReplayResult:
    """Train the online ``linear`` or ``logistic`` model over the landed
    stream and score every test line with the weights current at its
    file's arrival.  ``prior_state`` (a state table written by an earlier
    run) is resumed from: its batches are not learned again.
    ``initial_weights`` replaces the zero start (a live stream passes the
    weights its previous micro-batch left).  ``keep`` is called with the new
    state rows of every run of files as soon as it is learned."""
    spark, cfg = lines.sparkSession, CONFIGS[model]
    parsed, files = _by_file(lines, model)
    done = {} if prior_state is None else {
        r["file_name"]: r for r in prior_state.filter(F.col("model") == model).collect()}
    w = cfg.initial() if initial_weights is None else np.asarray(initial_weights, dtype=float)
    trained = [(f["file_name"], f["points"]) for f in files if f["role"] == "train"]
    known = {k: np.array(done[name]["weights"]) for k, (name, _) in enumerate(trained) if name in done}
    points = parsed.filter((F.col("role") == "train") & F.col("reason").isNull())
    state = []
    for run in online.learn_in_order(points, trained, w, partial(online.update_batch, cfg=cfg), known):
        rows = [(model, trained[k][0], k + 1, trained[k][1], after.tolist()) for k, after in enumerate(run, len(state))]
        new = [row for row in rows if row[1] not in done]
        if keep and new:
            keep(new)
        state += rows
    names, current = _on_arrival(files, {"train"}, w.tolist(), [row[-1] for row in state])
    table = spark.createDataFrame(
        state, "model string, file_name string, batch_no int, points bigint, weights array<double>")
    tests = parsed.filter((F.col("role") == "test") & F.col("reason").isNull())
    scored = tests.join(_file_table(spark, names, current), "file_name")
    columns, margin = ["line_id", "file_name", "values"], online.dot("values", "w")
    if cfg.loss == "squared":
        scored = scored.selectExpr(*columns, f"{margin} AS prediction")
    else:
        scored = scored.selectExpr(*columns, f"{online.sigmoid(margin)} AS probability").selectExpr(
            "*", "if(probability > 0.5, 1D, 0D) AS prediction")
    return ReplayResult(table, scored, stream_rejects(parsed), labeled_stream_points(parsed))


def batch_errors(lines: DataFrame, state: DataFrame, points: DataFrame | None = None) -> DataFrame:
    """How well each training batch was predicted by the weights its model had
    before learning it: ``model, file_name, batch_no, points, error``, the root
    mean square error of the linear model and the share of wrong classes of
    the logistic one.  Files without a valid point give no row.  ``points`` are
    the training points of ``lines``, where they have been parsed already."""
    if points is None:
        points = labeled_stream_points(parsed_stream(lines))
    before = Window.partitionBy("model").orderBy("batch_no")  # one row per file
    zeros = F.transform("weights", lambda _: F.lit(0.0))
    models = state.select("model", "file_name", "batch_no", "points",
                          F.coalesce(F.lag("weights").over(before), zeros).alias("w"))
    margin = online.dot("features", "w")
    loss = F.expr(f"if(model = 'linear', power({margin} - label, 2), "
                  f"double(double({online.sigmoid(margin)} > 0.5) <> label))")
    mean = (points.join(models, ["model", "file_name"])
            .groupBy("model", "file_name", "batch_no", "points").agg(F.avg(loss).alias("_mean")))
    return mean.select("model", "file_name", "batch_no", "points",
                       F.when(F.col("model") == "linear", F.sqrt("_mean")).otherwise(F.col("_mean")).alias("error"))


def _kmeans_step(total: online.Total, model: tuple, cfg: online.KMeansConfig) -> tuple:
    return online.kmeans_update(total, *model, cfg)


def replay_online_kmeans(lines: DataFrame, cfg: online.KMeansConfig = online.KMeansConfig(),
                         feedback: bool = True) -> ReplayResult:
    """Streaming k-means over the landed stream: training files update the
    centres; each test file is scored with the centres current at its
    arrival and, with ``feedback``, its points are then learned as the next
    batch.  State rows hold the centres and weights after every batch."""
    spark = lines.sparkSession
    parsed, files = _by_file(lines, "kmeans")
    vectors = parsed.filter(F.col("reason").isNull())
    learned = {"train", "test"} if feedback else {"train"}
    batches = [(f["file_name"], f["points"]) for f in files if f["role"] in learned]
    start = online.random_centres(spark, cfg)
    points = vectors.filter(F.col("role").isin(learned)).drop("label")
    after = [m for run in online.learn_in_order(points, batches, start, partial(_kmeans_step, cfg=cfg)) for m in run]
    state = [("kmeans", name, k + 1, size, centres.ravel().tolist(), weights.tolist())
             for k, ((name, size), (centres, weights)) in enumerate(zip(batches, after))]
    names, current = _on_arrival(files, learned, start[0].tolist(), [centres.tolist() for centres, _ in after])
    table = spark.createDataFrame(
        state, "model string, file_name string, batch_no int, points bigint, "
               "centres array<double>, weights array<double>")
    scored = vectors.filter(F.col("role") == "test").join(_file_table(spark, names, current, depth=2), "file_name")
    return ReplayResult(table, scored.select(
        "line_id", "file_name", "values", F.expr(online.nearest("w")).alias("cluster")),
        stream_rejects(parsed))
