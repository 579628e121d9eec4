"""Global positions in key order without a single-partition window.

``ordinal_positions`` gives each row the number of rows with a smaller key.
Keys are cut into buckets at approximate quantiles computed once (the cut
points become constants of the plan, so a recomputed task sees the same
buckets); rows are counted per bucket, the small table of counts is turned
into offsets, and only rows of one bucket are ever sorted together.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 1_000_000


def quantile_cuts(df: DataFrame, key: str, n_rows: int,
                  rows_per_bucket: int = ROWS_PER_BUCKET) -> list[float]:
    """Strictly increasing cut points splitting ``key`` into buckets of
    roughly ``rows_per_bucket`` rows."""
    n_buckets = max(1, math.ceil(n_rows / rows_per_bucket))
    if n_buckets == 1:
        return []
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = df.select(F.col(key).cast("double").alias(key)).approxQuantile(
        key, probs, 1.0 / (10 * n_buckets))
    return sorted(set(c for c in cuts if c is not None and not math.isnan(c)))


def bucket_by_cuts(df: DataFrame, key: str, cuts: list[float],
                   out_col: str = "_bucket") -> DataFrame:
    """Bucket number of each row: a monotone step function of the key."""
    if not cuts:
        return df.withColumn(out_col, F.lit(0.0))
    splits = [-float("inf")] + list(cuts) + [float("inf")]
    staged = df.withColumn("_bucket_key", F.col(key).cast("double"))
    return (Bucketizer(splits=splits, inputCol="_bucket_key", outputCol=out_col,
                       handleInvalid="keep")
            .transform(staged).drop("_bucket_key"))


def ordinal_positions(df: DataFrame, key: str, out_col: str = "seq",
                      order_cols: list[str] | None = None,
                      rows_per_bucket: int = ROWS_PER_BUCKET,
                      n_rows: int | None = None) -> DataFrame:
    """Add ``out_col``: the 0-based position of each row in ascending order
    of ``key`` (then ``order_cols`` for ties)."""
    if n_rows is None:
        n_rows = df.count()
    cuts = quantile_cuts(df, key, n_rows, rows_per_bucket)
    bucketed = bucket_by_cuts(df, key, cuts)
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # One row per bucket: n_rows / rows_per_bucket rows.
    offsets = counts.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket")
                          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("_n")).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(F.col(key), *[F.col(c) for c in order_cols or []])
    ranked = bucketed.withColumn("_rank", F.row_number().over(within) - 1)
    return (ranked.join(offsets, "_bucket")
            .withColumn(out_col, (F.col("_offset") + F.col("_rank")).cast("bigint"))
            .drop("_bucket", "_rank", "_offset"))


def dense_index(df: DataFrame, key: str, out_col: str) -> DataFrame:
    """Map each distinct value of ``key`` to consecutive ints from 0, in
    ascending key order: ``(key, out_col)``."""
    distinct = df.select(key).filter(F.col(key).isNotNull()).distinct()
    return ordinal_positions(distinct, key, out_col).withColumn(out_col, F.col(out_col).cast("int"))
