"""Random splits, stratified samples and generated random columns.

Every draw is a hash of (seed, row key) (see ``mlweave.functions.draws``),
so results do not depend on partitioning or on which executor recomputes a
partition.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mlweave.functions.draws import standard_normal, uniform


def split_column(key: Column, weights: list[float], names: list[str], seed: int) -> Column:
    """Part name of each row: ``names[k]`` with probability ``weights[k] /
    sum(weights)``, independently per key."""
    total = float(sum(weights))
    u = uniform(seed, key)
    expr = None
    acc = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        acc += w / total
        expr = (F.when(u < acc, F.lit(name)) if expr is None
                else expr.when(u < acc, F.lit(name)))
    last = F.lit(names[-1])
    return last if expr is None else expr.otherwise(last)


def fraction_column(stratum: Column, fractions: dict) -> Column:
    """The stratum's sampling fraction; strata without one (and null) get 0."""
    fmap = F.create_map(*[x for k, f in fractions.items() for x in (F.lit(k), F.lit(float(f)))])
    return F.coalesce(F.element_at(fmap, stratum), F.lit(0.0))


def sample_by_key(df: DataFrame, stratum: str, key: str, fractions: dict,
                  seed: int) -> DataFrame:
    """Stratified Bernoulli sample without replacement: a row is kept when
    its draw is below its stratum's fraction."""
    frac = fraction_column(F.col(stratum), fractions)
    return df.filter(F.col(stratum).isNotNull() & (uniform(seed, F.col(key)) < frac))


def sample_by_key_exact(df: DataFrame, stratum: str, key: str, fractions: dict,
                        seed: int, rows_per_bucket: int = 100_000) -> DataFrame:
    """Exactly ``ceil(fraction * n)`` rows of each stratum of n rows, every
    subset of that size equally likely: the rows with the smallest draws.

    A window over a whole stratum would send a dominant stratum to one task.
    Instead each stratum's draws are cut into equal-width buckets; buckets
    wholly below the cut are kept as they are and only the one bucket that
    straddles the cut is ranked.  The bucket count grows with the largest
    stratum so the ranked bucket stays near ``rows_per_bucket`` rows.
    """
    wanted = {k: f for k, f in fractions.items() if f > 0}
    eligible = (df.filter(F.col(stratum).isin(list(wanted)))
                .withColumn("_u", uniform(seed, F.col(key))))
    sizes = {r[0]: r[1] for r in eligible.groupBy(stratum).count().collect()}
    if not sizes:
        return eligible.drop("_u").limit(0)
    n_buckets = max(1, math.ceil(max(sizes.values()) / rows_per_bucket))
    need = {k: math.ceil(Decimal(str(wanted[k])) * n) for k, n in sizes.items()}
    staged = eligible.withColumn("_b", F.floor(F.col("_u") * n_buckets).cast("bigint"))
    counts = staged.groupBy(stratum, "_b").agg(F.count(F.lit(1)).alias("_n"))
    # One row per (stratum, bucket): at most len(fractions) * n_buckets rows.
    need_col = F.create_map(*[x for k, v in need.items() for x in (F.lit(k), F.lit(int(v)))])
    cum = Window.partitionBy(stratum).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    cuts = (counts.withColumn("_before", F.sum("_n").over(cum) - F.col("_n"))
            .withColumn("_need", F.element_at(need_col, F.col(stratum)))
            .filter((F.col("_before") < F.col("_need")))
            .select(stratum, "_b", (F.col("_need") - F.col("_before")).alias("_room"),
                    (F.col("_before") + F.col("_n") <= F.col("_need")).alias("_whole")))
    joined = staged.join(cuts, [stratum, "_b"])
    whole = joined.filter("_whole")
    edge = joined.filter(~F.col("_whole"))
    ranked = (edge.withColumn("_r", F.row_number().over(
        Window.partitionBy(stratum, "_b").orderBy("_u", key)))
        .filter(F.col("_r") <= F.col("_room")).drop("_r"))
    drop = ["_u", "_b", "_room", "_whole"]
    return whole.drop(*drop).unionByName(ranked.drop(*drop))


def random_normal_column(spark: SparkSession, n: int, seed: int,
                         num_partitions: int | None = None) -> DataFrame:
    """``(id, value)`` for ids 0..n-1 with independent N(0, 1) values."""
    ids = spark.range(0, n, numPartitions=num_partitions) if num_partitions else spark.range(0, n)
    return ids.select(F.col("id"), standard_normal(seed, F.col("id")).alias("value"))


def random_keyed_uniform(keys: DataFrame, key: str, per_key: int, seed: int) -> DataFrame:
    """``per_key`` independent U[0, 1) values for each distinct key."""
    distinct = keys.select(F.col(key).alias("key")).filter(F.col("key").isNotNull()).distinct()
    return (distinct.select("key", F.explode(F.sequence(F.lit(0), F.lit(per_key - 1))).alias("_k"))
            .select("key", uniform(seed, F.col("key"), F.col("_k")).alias("value")))
