"""Sampling laws: reproducibility across partitionings, exact counts,
moments of generated columns."""

import math

import numpy as np
from pyspark.sql import functions as F

from mlweave.operators import ordering, sampling, tuning


def strata(spark):
    rows = ([(i, "north") for i in range(3000)] + [(3000 + i, "south") for i in range(700)]
            + [(5000 + i, "South") for i in range(50)] + [(6000, None), (6001, "island")])
    return spark.createDataFrame(rows, "obs_id bigint, stratum string")


def test_split_is_reproducible_across_partitionings(spark):
    df = spark.range(5000).withColumnRenamed("id", "line_id")
    tag = sampling.split_column(F.col("line_id"), [0.7, 0.3], ["train", "test"], 13)
    a = {r.line_id: r.p for r in df.select("line_id", tag.alias("p")).collect()}
    b = {r.line_id: r.p for r in df.repartition(7).select("line_id", tag.alias("p")).collect()}
    assert a == b
    t = sum(1 for v in a.values() if v == "test")
    assert abs(t - 0.3 * 5000) <= 5 * math.sqrt(0.21 * 5000) + 1


def test_sample_by_key_bounds(spark):
    df = strata(spark)
    got = sampling.sample_by_key(df, "stratum", "obs_id", {"north": 0.2, "south": 0.3}, 5)
    counts = {r.stratum: r["count"] for r in got.groupBy("stratum").count().collect()}
    assert set(counts) <= {"north", "south"}
    assert abs(counts["north"] - 600) <= 5 * math.sqrt(3000 * 0.16) + 1
    again = sampling.sample_by_key(df.repartition(5), "stratum", "obs_id",
                                   {"north": 0.2, "south": 0.3}, 5)
    assert sorted(r.obs_id for r in got.collect()) == sorted(r.obs_id for r in again.collect())


def test_sample_by_key_exact_counts(spark):
    df = strata(spark)
    fr = {"north": 0.2, "south": 0.3, "island": 1.0, "west": 0.5}
    got = sampling.sample_by_key_exact(df, "stratum", "obs_id", fr, 9, rows_per_bucket=100)
    counts = {r.stratum: r["count"] for r in got.groupBy("stratum").count().collect()}
    assert counts == {"north": 600, "south": 210, "island": 1}
    assert got.select("obs_id").distinct().count() == got.count()
    again = sampling.sample_by_key_exact(df.repartition(3), "stratum", "obs_id", fr, 9,
                                         rows_per_bucket=100)
    assert sorted(r.obs_id for r in got.collect()) == sorted(r.obs_id for r in again.collect())


def test_exact_sample_of_ten(spark):
    rows = [(i, "a") for i in range(10)] + [(10 + i, "b") for i in range(10)]
    df = spark.createDataFrame(rows, "obs_id bigint, stratum string")
    got = sampling.sample_by_key_exact(df, "stratum", "obs_id", {"a": 0.2, "b": 0.3}, 1)
    counts = {r.stratum: r["count"] for r in got.groupBy("stratum").count().collect()}
    assert counts == {"a": 2, "b": 3}


def test_random_normal_moments(spark):
    n = 20000
    vals = np.array([r.value for r in sampling.random_normal_column(spark, n, 4).collect()])
    assert abs(vals.mean()) < 5 / math.sqrt(n)
    assert abs(vals.var(ddof=1) - 1) < 5 * math.sqrt(2 / n)
    ids = sorted(r.id for r in sampling.random_normal_column(spark, n, 4, 3).collect())
    assert ids == list(range(n))
    again = np.array([r.value for r in sampling.random_normal_column(spark, n, 4, 3).orderBy("id").collect()])
    assert np.array_equal(np.sort(vals), np.sort(again))


def test_keyed_uniform(spark):
    df = strata(spark)
    got = sampling.random_keyed_uniform(df, "stratum", 10, 2).collect()
    keys = {}
    for r in got:
        keys.setdefault(r.key, []).append(r.value)
        assert 0.0 <= r.value < 1.0
    assert set(keys) == {"north", "south", "South", "island"}
    assert all(len(v) == 10 for v in keys.values())


def test_ordinal_positions_across_buckets(spark):
    df = spark.range(0, 30000, 3).withColumnRenamed("id", "k").repartition(6)
    got = ordering.ordinal_positions(df, "k", "seq", rows_per_bucket=1000)
    rows = got.collect()
    assert sorted(r.seq for r in rows) == list(range(len(rows)))
    assert all(r.seq == r.k // 3 for r in rows)


def test_folds_are_dealt_in_groups_of_bounded_size(spark):
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    rows = spark.range(200_000).selectExpr("id AS doc_id", "1D AS label")
    spark.conf.set(coalesce, "false")
    try:
        folded = tuning.assign_folds(rows, "doc_id", "label", 5, 11)
        in_task = folded.groupBy(F.spark_partition_id().alias("task")).count().agg(F.max("count")).first()[0]
    finally:
        spark.conf.unset(coalesce)
    assert in_task < 120_000
    assert [r["count"] for r in folded.groupBy("fold").count().collect()] == [40_000] * 5
