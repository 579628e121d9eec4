"""Online-learning jobs replayed over the landed stream table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mlweave.operators.features import union_points
from mlweave.plans import common
from mlweave.sources.tables import is_complete, read_table, stored, write_each_once, write_once
from mlweave.streaming import replay
from mlweave.streaming.online import retrain_centres
from mlweave.streaming.parsing import DENSE, LABELED, SPARSE

STATE_SCHEMA = "model string, file_name string, batch_no int, points bigint, weights array<double>"


def _lines(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "stream_lines")


def _parsed(spark, tables_dir) -> DataFrame:
    return replay.parsed_stream(_lines(spark, tables_dir))


def _land(spark, tables_dir, select, name: str, out_dir: str | None) -> DataFrame:
    """The rows that ``select`` takes from the parsed stream; with ``out_dir``
    they and the lines that do not parse are written there."""
    parsed = _parsed(spark, tables_dir)
    if out_dir:
        parsed = stored(parsed)
        common.write(select(parsed), out_dir, name)
        common.write(replay.stream_rejects(parsed), out_dir, f"{name}_quarantine")
    return select(parsed)


def stream_labeled_points(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid training points of the linear and logistic streams, replays skipped."""
    return _land(spark, tables_dir, replay.labeled_stream_points, "stream_labeled_points", out_dir)


def stream_vectors(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid test vectors of every stream and training vectors of k-means."""
    return _land(spark, tables_dir, replay.vector_stream_points, "stream_vectors", out_dir)


def stream_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed lines of non-replayed files that do not parse as the point
    or vector their model and role expect, with the reason."""
    return replay.stream_rejects(_parsed(spark, tables_dir))


def stream_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per streamed file: model, role, file_name, batch_no (arrival
    order within the model, ties by name), first arrival time, replays (later
    arrivals under the same name, skipped), lines and valid_lines of the
    first arrival."""
    arrivals = (_lines(spark, tables_dir).groupBy("model", "role", "file_name")
                .agg(F.min("file_time").alias("first_arrival"),
                     F.countDistinct("file_time").alias("_arrivals")))
    counts = _parsed(spark, tables_dir).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("reason").isNull(), 1)).alias("valid_lines"))
    # One row per file: ordering files within a model is a small table.
    order = Window.partitionBy("model").orderBy("first_arrival", "file_name")
    return (arrivals.join(counts, "file_name")
            .select("model", "role", "file_name",
                    F.row_number().over(order).cast("int").alias("batch_no"),
                    "first_arrival", (F.col("_arrivals") - 1).alias("replays"), "lines", "valid_lines"))


def _learned(spark: SparkSession, tables_dir: str, model: str, out_dir: str | None) -> replay.ReplayResult:
    """Learn and score one model's stream.  With ``out_dir`` the state rows of every
    run of files are written to ``<model>_state`` as soon as it is learned, and a
    later run resumes from there."""
    lines = _lines(spark, tables_dir)
    if not out_dir:
        return replay.replay_online_regression(lines, model)
    folder = f"{out_dir.rstrip('/')}/{model}_state"

    def keep(rows: list[tuple]) -> None:
        write_once(spark.createDataFrame(rows, STATE_SCHEMA).coalesce(1), f"{folder}/batch-{rows[-1][2]:08d}")

    prior = spark.read.schema(STATE_SCHEMA).parquet(f"{folder}/batch-*") if is_complete(spark, f"{folder}/batch-*") else None
    return replay.replay_online_regression(lines, model, prior, keep=keep)


def _regression_job(spark: SparkSession, tables_dir: str, model: str, out_dir: str | None) -> DataFrame:
    """Scores of one model's test lines.  With ``out_dir`` each test file's scores
    are written once, below ``<model>_scored``, next to the state and the invalid
    lines."""
    result = _learned(spark, tables_dir, model, out_dir)
    scored = result.predictions.drop("values")
    if out_dir:
        base = f"{out_dir.rstrip('/')}/{model}"
        write_each_once(scored, f"{base}_scored", F.translate("file_name", "/", "-"))
        write_once(result.rejects, f"{base}_quarantine")
    return scored


def streaming_linear_regression_job(spark: SparkSession, tables_dir: str,
                                    out_dir: str | None = None) -> DataFrame:
    """Online linear regression over the stream: a prediction per test line."""
    return _regression_job(spark, tables_dir, "linear", out_dir)


def streaming_logistic_regression_job(spark: SparkSession, tables_dir: str,
                                      out_dir: str | None = None) -> DataFrame:
    """Online logistic regression over the stream: a class per test line."""
    return _regression_job(spark, tables_dir, "logistic", out_dir)


def online_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the online linear and logistic models predict each training
    batch just before they learn from it."""
    lines = _lines(spark, tables_dir)
    linear, logistic = (replay.replay_online_regression(lines, model) for model in ("linear", "logistic"))
    return replay.batch_errors(lines, linear.state.unionByName(logistic.state), linear.points.unionByName(logistic.points))


def streaming_kmeans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every streamed k-means test point, scored with the centres
    current at its arrival; scored points are fed back as training input."""
    return replay.replay_online_kmeans(_lines(spark, tables_dir)).predictions.select(
        "line_id", "file_name", "cluster")


def _final_weights(state: DataFrame) -> DataFrame:
    last = state.orderBy(F.col("batch_no").desc()).limit(1)
    return last.select(F.posexplode("weights").alias("feature", "weight")).select(
        F.col("feature").cast("int"), "weight")


def online_linear_weights(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weights of the online linear model after the whole stream; with ``out_dir``
    the weights after every batch are kept there."""
    state = _learned(spark, tables_dir, "linear", out_dir).state
    if state.isEmpty():
        return spark.createDataFrame([(i, 0.0) for i in range(8)], "feature int, weight double")
    return _final_weights(state)


def online_logistic_weights(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weights of the online logistic model after the whole stream; with ``out_dir``
    the weights after every batch are kept there."""
    state = _learned(spark, tables_dir, "logistic", out_dir).state
    if state.isEmpty():
        return spark.createDataFrame([(i, 0.0) for i in range(16)], "feature int, weight double")
    return _final_weights(state)


def online_state_history(spark: SparkSession, tables_dir: str,
                         prior_state: DataFrame | None = None) -> DataFrame:
    """Weights after every training batch of the linear and logistic
    models; a run given its earlier state resumes where it stopped."""
    lines = _lines(spark, tables_dir)
    linear = replay.replay_online_regression(lines, "linear", prior_state).state
    logistic = replay.replay_online_regression(lines, "logistic", prior_state).state
    return linear.unionByName(logistic)


def online_kmeans_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(cluster, center, weight)`` after the whole k-means stream."""
    state = replay.replay_online_kmeans(_lines(spark, tables_dir)).state
    last = state.orderBy(F.col("batch_no").desc()).limit(1).first()
    if last is None:
        return spark.createDataFrame([], "cluster int, center array<double>, weight double")
    k = len(last["weights"])
    width = len(last["centres"]) // k
    rows = [(c, last["centres"][c * width:(c + 1) * width], float(last["weights"][c]))
            for c in range(k)]
    return spark.createDataFrame(rows, "cluster int, center array<double>, weight double")


def kmeans_retrain_job(spark: SparkSession, tables_dir: str, rounds: int = 20, tol: float = 1e-4) -> DataFrame:
    """Retrain the online clusters on all landed and streamed points, and report
    how far each centre had strayed and what that cost."""
    streamed = replay.vector_stream_points(_parsed(spark, tables_dir)).filter("model = 'kmeans'").select("values")
    points = union_points(common.vectors(spark, tables_dir).rows.select("values"), streamed)
    start = online_kmeans_centres(spark, tables_dir).orderBy("cluster").collect()  # one row per centre
    schema = ("cluster int, online_center array<double>, center array<double>, moved double, points bigint, "
              "cost_before double, cost_after double")
    if not start or points.isEmpty():
        return spark.createDataFrame([], schema)
    online_centres = np.array([r["center"] for r in start])
    centres, sums, before, after = retrain_centres(points, online_centres, rounds, tol)
    moved = np.linalg.norm(centres - online_centres, axis=1)
    rows = [(r["cluster"], r["center"], centres[c].tolist(), float(moved[c]), int(sums[c]), before, after) for c, r in enumerate(start)]
    return spark.createDataFrame(rows, schema)


# Reference SQL (DuckDB) for the stream parsers, with the same line patterns.
def _vector_sql(text: str) -> str:
    """DuckDB expression: dense values of a vector literal, or NULL."""
    inner = f"regexp_replace({text}, '^\\s*[\\[]\\s*|\\s*[\\]]\\s*$', '', 'g')"
    dense = (f"CASE WHEN {inner} = '' THEN CAST([] AS DOUBLE[]) ELSE list_transform("
             f"string_split_regex({inner}, '\\s*,\\s*'), lambda x: CAST(x AS DOUBLE)) END")
    lists = f"regexp_extract_all({text}, '(\\[[^\\]]*\\])', 1)"

    def part(k):
        body = f"regexp_replace({lists}[{k}], '^\\s*[\\[]\\s*|\\s*[\\]]\\s*$', '', 'g')"
        return (f"CASE WHEN {body} = '' THEN CAST([] AS DOUBLE[]) ELSE list_transform("
                f"string_split_regex({body}, '\\s*,\\s*'), lambda x: CAST(x AS DOUBLE)) END")

    size = f"CAST(regexp_extract({text}, '^\\(\\s*([0-9]+)', 1) AS INTEGER)"
    idx, vals = part(1), part(2)
    sparse = (f"CASE WHEN len({idx}) = len({vals}) AND len(list_distinct({idx})) = len({idx}) "
              f"AND coalesce(list_bool_and(list_transform({idx}, lambda i: i >= 0 AND i < {size})), true) "
              f"THEN list_transform(range({size}), lambda k: coalesce({vals}[list_position({idx}, k)], 0.0)) END")
    return (f"CASE WHEN regexp_full_match({text}, '{DENSE}') THEN {dense} "
            f"WHEN regexp_full_match({text}, '{SPARSE}') THEN {sparse} END")


_WIDTH_SQL = "CASE model WHEN 'linear' THEN 8 WHEN 'logistic' THEN 16 WHEN 'kmeans' THEN 3 END"
_FIRST_ARRIVALS_SQL = """
SELECT s.* FROM stream_lines s
JOIN (SELECT file_name, min(file_time) AS t0 FROM stream_lines GROUP BY file_name) f
  ON s.file_name = f.file_name AND s.file_time = f.t0
"""

STREAM_LABELED_POINTS_SQL = f"""
WITH p AS (
  SELECT line_id, model, file_name, {_WIDTH_SQL} AS d,
         TRY_CAST(regexp_extract(line, '{LABELED}', 1) AS DOUBLE) AS y,
         {_vector_sql(f"regexp_extract(line, '{LABELED}', 2)")} AS features
  FROM ({_FIRST_ARRIVALS_SQL})
  WHERE role = 'train' AND model IN ('linear', 'logistic') AND regexp_full_match(line, '{LABELED}'))
SELECT line_id, model, file_name, CASE WHEN y = 0 THEN 0.0 ELSE y END AS label, features
FROM p
WHERE isfinite(y) AND features IS NOT NULL AND len(features) = d
  AND coalesce(list_bool_and(list_transform(features, lambda x: isfinite(x))), true)
  AND (model <> 'logistic' OR y IN (0, 1))
"""

STREAM_VECTORS_SQL = f"""
WITH p AS (
  SELECT line_id, model, role, file_name, {_WIDTH_SQL} AS d,
         {_vector_sql("trim(line, ' ')")} AS "values"
  FROM ({_FIRST_ARRIVALS_SQL})
  WHERE role = 'test' OR (role = 'train' AND model = 'kmeans'))
SELECT line_id, model, role, file_name, "values"
FROM p
WHERE "values" IS NOT NULL AND len("values") = d
  AND coalesce(list_bool_and(list_transform("values", lambda x: isfinite(x))), true)
"""

STREAM_LINE_QUARANTINE_SQL = f"""
WITH f AS ({_FIRST_ARRIVALS_SQL}),
t AS (
  SELECT line_id, model, file_name, line_no, line, {_WIDTH_SQL} AS d,
         TRY_CAST(regexp_extract(line, '{LABELED}', 1) AS DOUBLE) AS y,
         CASE WHEN regexp_full_match(line, '{LABELED}')
              THEN {_vector_sql(f"regexp_extract(line, '{LABELED}', 2)")} END AS v
  FROM f WHERE role = 'train' AND model IN ('linear', 'logistic')),
u AS (
  SELECT line_id, model, file_name, line_no, line, {_WIDTH_SQL} AS d,
         {_vector_sql("trim(line, ' ')")} AS v
  FROM f WHERE role = 'test' OR (role = 'train' AND model = 'kmeans')),
reasons AS (
  SELECT line_id, model, file_name, line_no, line,
         CASE WHEN y IS NULL OR NOT isfinite(y) OR v IS NULL
                   OR NOT coalesce(list_bool_and(list_transform(v, lambda x: isfinite(x))), true)
              THEN 'malformed'
              WHEN len(v) <> d THEN 'width'
              WHEN model = 'logistic' AND y NOT IN (0, 1) THEN 'bad_label' END AS reason
  FROM t
  UNION ALL
  SELECT line_id, model, file_name, line_no, line,
         CASE WHEN v IS NULL OR NOT coalesce(list_bool_and(list_transform(v, lambda x: isfinite(x))), true)
              THEN 'malformed'
              WHEN len(v) <> d THEN 'width' END
  FROM u)
SELECT * FROM reasons WHERE reason IS NOT NULL
"""

STREAM_BATCHES_SQL = f"""
WITH a AS (SELECT model, role, file_name, min(file_time) AS first_arrival,
                  count(DISTINCT file_time) - 1 AS replays
           FROM stream_lines GROUP BY model, role, file_name),
c AS (SELECT file_name, count(*) AS lines FROM ({_FIRST_ARRIVALS_SQL}) GROUP BY file_name),
v AS (SELECT file_name, count(*) AS valid_lines FROM (
        SELECT file_name FROM ({STREAM_LABELED_POINTS_SQL})
        UNION ALL SELECT file_name FROM ({STREAM_VECTORS_SQL})) GROUP BY file_name)
SELECT a.model, a.role, a.file_name,
       CAST(row_number() OVER (PARTITION BY a.model ORDER BY a.first_arrival, a.file_name) AS INTEGER) AS batch_no,
       a.first_arrival, a.replays, c.lines, coalesce(v.valid_lines, 0) AS valid_lines
FROM a JOIN c USING (file_name) LEFT JOIN v USING (file_name)
"""
