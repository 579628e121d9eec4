"""Structured Streaming jobs for the online learners.

One file source watches a folder with ``train/`` and ``test/`` sub-folders;
with ``maxFilesPerTrigger=1`` each micro-batch is one newly arrived file, in
arrival order, and a path already seen is never read again.  For micro-batch
N, ``foreachBatch``:

1. loads the state of batch N - 1 (or the initial model), so a replayed
   batch starts from the same state and nothing is learned twice;
2. updates the model with the batch's valid training lines (every pass a
   distributed aggregate) and writes state N;
3. scores the batch's valid test lines with the updated model and writes
   ``out_dir/batch_id=N`` once, when there is anything to write (a replayed
   batch finds its complete output and leaves it as it is), and the lines
   that do not parse beside it.

The state table lives beside the stream checkpoint, because batch ids start
again from 0 with a new checkpoint.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mlweave.streaming import online
from mlweave.streaming.parsing import parse_vector_lines, vector_text
from mlweave.sources.tables import write_once
from mlweave.streaming.replay import CONFIGS, replay_online_regression

STATE_SCHEMA = "batch_id long, file_name string, points long, weights array<double>"
KMEANS_STATE_SCHEMA = ("batch_id long, file_name string, points long, "
                       "centres array<double>, weights array<double>")


def watch_lines(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Streaming lines of new files under ``folder``: ``role`` (from the
    ``train``/``test`` sub-folder), ``file_name``, ``file_time`` (the file's
    modification time) and ``line``; up to ``files_per_trigger`` files per
    micro-batch, taken in arrival order."""
    lines = (spark.readStream.format("text").option("maxFilesPerTrigger", files_per_trigger)
             .option("recursiveFileLookup", "true").load(folder))
    path = F.col("_metadata.file_path")
    # The role is the first folder below the watched one, wherever that lies.
    below = F.substring_index(path, f"/{folder.rstrip('/').rpartition('/')[2]}/", -1)
    return lines.select(
        F.when(below.startswith("train/"), F.lit("train")).otherwise(F.lit("test")).alias("role"),
        path.alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("file_time"),
        F.col("value").alias("line"))


def _latest_state(spark: SparkSession, state_dir: str, batch_id: int):
    """The state that the micro-batch before this one left."""
    return spark.read.parquet(f"{state_dir}/batch_id={batch_id - 1}").first() if batch_id else None


def _write_state(spark: SparkSession, state_dir: str, batch_id: int, row: tuple, schema: str) -> None:
    """State N, written once: a replay of batch N recomputes the same state
    from state N - 1, so a complete earlier copy is kept."""
    write_once(spark.createDataFrame([row], schema).drop("batch_id").coalesce(1),
               f"{state_dir}/batch_id={batch_id}")


def _publish(df: DataFrame, out_dir: str, batch_id: int) -> None:
    """Scored rows of batch N, written once and only when there are any."""
    if not df.isEmpty():
        write_once(df, f"{out_dir}/batch_id={batch_id}")


def online_regression_batch(model: str, state_dir: str, out_dir: str, rejects_dir: str):
    """The ``foreachBatch`` function of an online linear or logistic model.
    Each file of a micro-batch is its own update, in arrival order (as in the
    replay of a landed stream), starting from the state the previous
    micro-batch left; state N holds the weights after the last file."""
    cfg = CONFIGS[model]

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prior = _latest_state(spark, state_dir, batch_id)
        w0 = np.array(prior["weights"]) if prior is not None else cfg.initial()
        lines = batch.select(F.monotonically_increasing_id().alias("line_id"),
                             F.lit(model).alias("model"), "role", "file_name", "file_time",
                             F.lit(None).cast("int").alias("line_no"), "line")
        res = replay_online_regression(lines, model, initial_weights=w0)
        states = res.state.orderBy("batch_no").collect()  # one row per file of the micro-batch
        w = states[-1]["weights"] if states else w0.tolist()
        _write_state(spark, state_dir, batch_id,
                     (batch_id, ",".join(r["file_name"] for r in states), sum(r["points"] for r in states), w),
                     STATE_SCHEMA)
        _publish(res.predictions.drop("line_id"), out_dir, batch_id)
        _publish(res.rejects.select("file_name", "line", "reason"), rejects_dir, batch_id)

    return process


def start_online_regression(spark: SparkSession, model: str, folder: str, out_dir: str,
                            checkpoint_dir: str, state_dir: str | None = None,
                            available_now: bool = True, interval: str = "20 seconds",
                            files_per_trigger: int = 1) -> StreamingQuery:
    """Start the online ``linear`` or ``logistic`` learner on ``folder``.
    With ``files_per_trigger`` above 1 a micro-batch takes several files and
    still learns from them one by one, in arrival order.  Lines that do not
    parse go to ``<out_dir>_quarantine``."""
    state_dir = state_dir or f"{checkpoint_dir.rstrip('/')}/model_state"
    handler = online_regression_batch(model, state_dir, out_dir, f"{out_dir.rstrip('/')}_quarantine")
    writer = (watch_lines(spark, folder, files_per_trigger).writeStream
              .foreachBatch(handler)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def online_kmeans_batch(cfg: online.KMeansConfig, state_dir: str, out_dir: str, rejects_dir: str,
                        feedback_dir: str | None = None):
    """The ``foreachBatch`` function of streaming k-means.  Scored test
    points are written once to ``feedback_dir`` (a training folder), named
    by batch id, so they are learned in a later batch."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prior = _latest_state(spark, state_dir, batch_id)
        if prior is None:
            centres, weights = online.random_centres(spark, cfg)
        else:
            centres = np.array(prior["centres"]).reshape(cfg.k, cfg.width)
            weights = np.array(prior["weights"])
        lines = parse_vector_lines(batch, cfg.width).persist()
        parsed = lines.filter(F.col("reason").isNull())
        scored = parsed.filter(F.col("role") == "test").select(
            "file_name", "values", F.expr(online.nearest(online.constants(centres, "array<array<double>>"))).alias("cluster"))
        points = parsed.filter(F.col("role") == "train").select(F.lit(0).alias("batch"), "values")  # one update for all
        m = points.count()
        if m:
            held = online.BatchPoints(points)
            centres, weights = online.kmeans_update(held.total, centres, weights, cfg)
            held.release()
        names = [r["file_name"] for r in lines.select("file_name").distinct().collect()]
        _write_state(spark, state_dir, batch_id,
                     (batch_id, ",".join(sorted(names)), int(m), centres.ravel().tolist(),
                      weights.tolist()), KMEANS_STATE_SCHEMA)
        _publish(scored, out_dir, batch_id)
        if feedback_dir and not scored.isEmpty():
            write_once(scored.select(vector_text(F.col("values")).alias("value")).coalesce(1),
                       f"{feedback_dir.rstrip('/')}/fed-{batch_id:08d}", "text")
        _publish(lines.filter(F.col("reason").isNotNull()).select("file_name", "line", "reason"), rejects_dir, batch_id)
        lines.unpersist()

    return process


def start_online_kmeans(spark: SparkSession, folder: str, out_dir: str, checkpoint_dir: str,
                        cfg: online.KMeansConfig = online.KMeansConfig(),
                        state_dir: str | None = None, feedback: bool = True,
                        available_now: bool = True, interval: str = "20 seconds") -> StreamingQuery:
    """Start streaming k-means on ``folder``; with ``feedback`` scored test
    points are published into ``folder/train/feedback``."""
    state_dir = state_dir or f"{checkpoint_dir.rstrip('/')}/model_state"
    feedback_dir = f"{folder.rstrip('/')}/train/feedback" if feedback else None
    writer = (watch_lines(spark, folder).writeStream
              .foreachBatch(online_kmeans_batch(cfg, state_dir, out_dir, f"{out_dir.rstrip('/')}_quarantine",
                                                feedback_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
