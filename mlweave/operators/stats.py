"""Summary statistics and hypothesis tests as Spark aggregates.

Every statistic is one or two aggregation passes with map-side partial
aggregation; intermediate tables are per-category counts, whose size is
bounded by the number of categories, not by the data.  Only aggregated
values (a matrix of feature correlations, one statistic per test) reach
the driver.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation, KolmogorovSmirnovTest
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mlweave.functions.distributions import chi2_sf, ks_sf


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def column_summary(vectors: DataFrame, values_col: str, width: int) -> DataFrame:
    """Per dimension: count, max, min, L1 and L2 norms, sample variance and
    non-zero count, from one aggregation pass over the vectors."""
    aggs = [F.count(F.lit(1)).alias("count")]
    for d in range(width):
        v = F.element_at(values_col, d + 1)
        aggs += [F.max(v).alias(f"max{d}"), F.min(v).alias(f"min{d}"),
                 F.sum(F.abs(v)).alias(f"l1{d}"), F.sqrt(F.sum(v * v)).alias(f"l2{d}"),
                 F.var_samp(v).alias(f"var{d}"),
                 F.count(F.when(v != 0.0, 1)).alias(f"nz{d}")]
    row = vectors.agg(*aggs)
    per_dim = F.array(*[F.struct(F.lit(d).alias("dim"), F.col(f"max{d}").alias("max"),
                                 F.col(f"min{d}").alias("min"), F.col(f"l1{d}").alias("l1"),
                                 F.col(f"l2{d}").alias("l2"), F.col(f"var{d}").alias("variance"),
                                 F.col(f"nz{d}").alias("nonzeros"))
                        for d in range(width)])
    return (row.select("count", F.inline(per_dim))
            .select("dim", "count", "max", "min", "l1", "l2", "variance", "nonzeros"))


def _pearson(x: Column, y: Column, sx: Column, sy: Column) -> Column:
    r = F.try_divide(F.covar_samp(x, y), sx * sy)
    # least/greatest skip nulls, so clamp only a defined value.
    return F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def pearson_corr(df: DataFrame, x: str, y: str) -> DataFrame:
    """``(n, r)`` over rows where both columns are finite numbers; r is null
    for fewer than two pairs or a constant series."""
    pairs = df.filter(_finite(F.col(x)) & _finite(F.col(y)))
    r = _pearson(F.col(x), F.col(y), F.stddev_samp(x), F.stddev_samp(y))
    return pairs.agg(F.count(F.lit(1)).alias("n"), r.alias("r"))


def correlation_matrix(points: DataFrame, features_col: str, width: int) -> DataFrame:
    """The width x width Pearson matrix as ``(i, j, corr)`` rows.

    Spark's distributed covariance (mean-centred Gram matrix, tree
    aggregated) gives the matrix; one aggregate (which also fills the cache)
    counts the points and marks constant features, whose pairs are null, as
    is everything with fewer than two points."""
    # Several passes follow (summary, means, covariance): keep the features.
    arr = points.select(F.col(features_col).alias("f")).persist(StorageLevel.MEMORY_AND_DISK)
    f = [F.element_at("f", k + 1) for k in range(width)]
    summary = arr.agg(F.count(F.lit(1)).alias("n"),
                      *[(F.max(f[k]) > F.min(f[k])).alias(f"v{k}") for k in range(width)]).first()
    n = int(summary["n"])
    cells = [[None] * width for _ in range(width)]
    if n >= 2:
        varying = [bool(summary[f"v{k}"]) for k in range(width)]
        vec = arr.select(array_to_vector("f").alias("v"))
        matrix = Correlation.corr(vec, "v", "pearson").first()[0].toArray()
        for a in range(width):
            for b in range(width):
                if varying[a] and varying[b]:
                    val = 1.0 if a == b else float(matrix[a, b])
                    cells[a][b] = None if math.isnan(val) else max(-1.0, min(1.0, val))
    arr.unpersist()
    rows = [(a, b, cells[a][b]) for a in range(width) for b in range(width)]
    return points.sparkSession.createDataFrame(rows, "i int, j int, corr double")


def _with_p_value(stats: DataFrame) -> DataFrame:
    """Append the chi-square upper tail to a table of (statistic, df) rows.

    The table is already aggregated (one row per test), so its rows are
    brought to the driver, the tail probability is evaluated there and the
    small result is returned as a DataFrame."""
    rows = stats.collect()
    fields = stats.schema.fields
    out = [tuple(r) + (chi2_sf(r["statistic"], None if r["df"] is None else float(r["df"])),)
           for r in rows]
    schema = T.StructType(list(fields) + [T.StructField("p_value", T.DoubleType())])
    return stats.sparkSession.createDataFrame(out, schema)


def chisq_uniform(df: DataFrame, category: str) -> DataFrame:
    """Goodness of fit of the category counts against equal frequencies."""
    counts = (df.filter(F.col(category).isNotNull())
              .groupBy(category).agg(F.count(F.lit(1)).alias("o")))
    everything = Window.partitionBy()
    # The counts table has one row per category, so one window partition
    # over it is small.
    cells = (counts.withColumn("n", F.sum("o").over(everything))
             .withColumn("k", F.count(F.lit(1)).over(everything))
             .withColumn("e", F.col("n") / F.col("k")))
    stats = cells.agg(F.max("n").cast("bigint").alias("n"),
                      F.coalesce(F.sum((F.col("o") - F.col("e")) ** 2 / F.col("e")),
                                 F.lit(0.0)).alias("statistic"),
                      F.coalesce(F.max("k") - 1, F.lit(0)).cast("int").alias("df"))
    stats = stats.withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    return _with_p_value(stats).select("n", "statistic", "df", "p_value")


def chisq_expected(df: DataFrame, category: str, weights: dict) -> DataFrame:
    """Goodness of fit against given expected proportions (rescaled to the
    observed total).  A category outside ``weights`` fails the job."""
    total_w = float(sum(weights.values()))
    wmap = F.create_map(*[x for k, w in weights.items() for x in (F.lit(k), F.lit(float(w)))])
    obs = df.filter(F.col(category).isNotNull())
    known = F.element_at(wmap, F.col(category))
    checked = obs.withColumn("_w", F.when(known.isNotNull(), known).otherwise(
        F.raise_error(F.concat(F.lit("category without an expected weight: "),
                               F.col(category).cast("string")))))
    # Grouping by the weight keeps its check in the plan.
    counts = checked.groupBy(category, "_w").agg(F.count(F.lit(1)).alias("o"))
    agg = counts.agg(F.coalesce(F.sum("o"), F.lit(0)).alias("n"),
                     F.map_from_entries(F.collect_list(F.struct(F.col(category), F.col("o"))))
                     .alias("obs"))
    terms = []
    for k, w in weights.items():
        o = F.coalesce(F.element_at("obs", F.lit(k)), F.lit(0)).cast("double")
        e = F.col("n") * F.lit(float(w) / total_w)
        terms.append(F.try_divide((o - e) ** 2, e))
    stat = terms[0]
    for t in terms[1:]:
        stat = stat + t
    stats = agg.select(F.col("n").cast("bigint").alias("n"), stat.alias("statistic"),
                       F.lit(len(weights) - 1).cast("int").alias("df"))
    return _with_p_value(stats).select("n", "statistic", "df", "p_value")


def chisq_frequencies(cells: DataFrame, observed: str, expected: str | None = None) -> DataFrame:
    """Goodness of fit of given frequencies, one row of ``cells`` per
    category: ``(total, statistic, df, p_value)``.

    Frequencies are expected in proportion to the ``expected`` column, or
    equal without one.  A negative frequency or a total of zero fails."""
    everything = Window.partitionBy()  # one row per category
    share = F.col(expected).cast("double") if expected else F.lit(1.0)
    cells = cells.select(F.col(observed).cast("double").alias("o"), share.alias("w"))
    cells = cells.select("o", (F.sum("o").over(everything) * F.col("w") / F.sum("w").over(everything)).alias("e"))
    total = F.coalesce(F.sum("o"), F.lit(0.0))
    checked = F.when((total == 0) | (F.min("o") < 0), F.raise_error(
        F.lit("frequencies must not be negative or all zero")).cast("double")).otherwise(total)
    stats = cells.agg(checked.alias("total"),
                      F.sum(F.try_divide((F.col("o") - F.col("e")) ** 2, F.col("e"))).alias("statistic"),
                      (F.count(F.lit(1)) - 1).cast("int").alias("df"))
    return _with_p_value(stats)


def chisq_independence(df: DataFrame, a: str, b: str) -> DataFrame:
    """Pearson independence test of two categorical columns, empty cells
    included, no continuity correction."""
    pairs = df.filter(F.col(a).isNotNull() & F.col(b).isNotNull()).select(
        F.col(a).alias("a"), F.col(b).alias("b"))
    cells = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("o"))
    everything = Window.partitionBy()
    # Cell table: one row per non-empty (a, b) pair.
    cells = (cells.withColumn("row_total", F.sum("o").over(Window.partitionBy("a")))
             .withColumn("col_total", F.sum("o").over(Window.partitionBy("b")))
             .withColumn("n", F.sum("o").over(everything)))
    e = F.col("row_total") * F.col("col_total") / F.col("n")
    stats = cells.agg(
        F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("n"),
        F.sum((F.col("o") - e) ** 2 / e).alias("_nonempty"),
        F.sum(e).alias("_mass"),
        F.countDistinct("a").alias("r"), F.countDistinct("b").alias("c"))
    stats = stats.select(
        "n",
        F.coalesce(F.col("_nonempty") + (F.col("n") - F.col("_mass")), F.lit(0.0)).alias("statistic"),
        (F.greatest(F.col("r") - 1, F.lit(0)) * F.greatest(F.col("c") - 1, F.lit(0))).cast("int").alias("df"))
    stats = stats.withColumn("statistic", F.when(F.col("df") == 0, 0.0).otherwise(F.col("statistic")))
    return _with_p_value(stats).select("n", "statistic", "df", "p_value")


def chisq_features(points: DataFrame, features_col: str = "features",
                   label_col: str = "label") -> DataFrame:
    """One independence test per feature position against the label, every
    distinct feature value a category.  See :func:`chisq_sparse_features`."""
    features = F.col(features_col)
    width = points.agg(F.max(F.size(features))).first()[0] or 0
    if not width:
        return points.sparkSession.createDataFrame([], "feature int, statistic double, df bigint, p_value double")
    positions = F.filter(F.sequence(F.lit(1), F.size(features)), lambda k: F.element_at(features, k) != 0)
    return chisq_sparse_features(points.select(F.col(label_col).alias("label"), positions.alias("indices"),
                                               F.filter(features, lambda v: v != 0).alias("values")), width)


def chisq_sparse_features(points: DataFrame, width: int) -> DataFrame:
    """One independence test against ``label`` for each of ``width`` features,
    given by ``indices`` (from 1) and ``values``; absent values are 0.

    Only values other than 0 become rows, counted per (feature, value, label) with
    map-side combining.  How often a feature is 0 follows from the label's total."""
    # Two passes follow (label totals, cell counts): keep the columns.
    points = points.select("label", "indices", "values").persist(StorageLevel.MEMORY_AND_DISK)
    label_totals = points.groupBy("label").agg(F.count(F.lit(1)).alias("label_total"))
    n, n_labels = label_totals.agg(F.coalesce(F.sum("label_total"), F.lit(0)), F.count(F.lit(1))).first()
    stored_cells = (points.select("label", F.inline(F.arrays_zip("indices", "values"))).filter("values <> 0")
                    .groupBy(F.col("indices").cast("int").alias("feature"), F.col("values").alias("value"), "label")
                    .agg(F.count(F.lit(1)).alias("o")))
    zeros = (label_totals.select("label", "label_total", F.explode(F.sequence(F.lit(1), F.lit(width))).alias("feature"))
             .join(stored_cells.groupBy("feature", "label").agg(F.sum("o").alias("_other")), ["feature", "label"], "left")
             .select("feature", F.lit(0.0).alias("value"), "label", (F.col("label_total") - F.coalesce("_other", F.lit(0))).alias("o")))
    cells = stored_cells.union(zeros.filter("o > 0"))
    value_totals = cells.groupBy("feature", "value").agg(F.sum("o").alias("value_total"))
    e = F.col("value_total") * F.col("label_total") / F.lit(float(n))
    stats = (cells.join(label_totals, "label").join(value_totals, ["feature", "value"])
             .groupBy("feature").agg(F.sum((F.col("o") - e) ** 2 / e).alias("_nonempty"), F.sum(e).alias("_mass"))
             .join(value_totals.groupBy("feature").agg(F.count(F.lit(1)).alias("_values")), "feature"))
    df_col = ((F.col("_values") - 1) * F.lit(n_labels - 1)).cast("bigint")
    stats = stats.select("feature", F.when(df_col == 0, F.lit(0.0)).otherwise(
        F.col("_nonempty") + (F.lit(float(n)) - F.col("_mass"))).alias("statistic"), df_col.alias("df"))
    result = _with_p_value(stats)
    points.unpersist()
    return result


#: Sample size from which the tail series replaces the exact distribution, whose
#: routine takes the size as a 32-bit number.
LARGE_SAMPLE = 1_000_000


def ks_test_normal(df: DataFrame, col: str, mean: float = 0.0, sd: float = 1.0) -> DataFrame:
    """Two-sided one-sample Kolmogorov-Smirnov test against N(mean, sd^2)
    over the finite values of ``col``.  The statistic comes from Spark's
    distributed sort-based implementation; the p-value is that of the exact
    finite-sample distribution of D, or of its series for large samples."""
    sample = df.filter(_finite(F.col(col))).select(F.col(col).cast("double").alias("x"))
    n = sample.count()
    if n == 0:
        return df.sparkSession.createDataFrame(
            [(0, None, None)], "n bigint, statistic double, p_value double")
    res = KolmogorovSmirnovTest.test(sample, "x", "norm", float(mean), float(sd))
    if n >= LARGE_SAMPLE:
        statistic = float(res.first()["statistic"])
        return df.sparkSession.createDataFrame([(n, statistic, ks_sf(statistic, n))], "n bigint, statistic double, p_value double")
    return res.select(F.lit(n).cast("bigint").alias("n"),
                      F.col("statistic").cast("double").alias("statistic"),
                      F.col("pValue").cast("double").alias("p_value"))


def kernel_density(df: DataFrame, col: str, points: list[float],
                   bandwidth: float = 1.0) -> DataFrame:
    """Gaussian kernel density estimate at fixed evaluation points: one
    aggregation pass computing one mean per point."""
    sample = df.filter(_finite(F.col(col)))
    norm = 1.0 / (bandwidth * math.sqrt(2.0 * math.pi))
    x = F.col(col)
    aggs = [F.avg(F.exp(-(((F.lit(float(p)) - x) / bandwidth) ** 2) / 2.0) * norm).alias(f"d{k}")
            for k, p in enumerate(points)]
    row = sample.agg(*aggs)
    cells = F.array(*[F.struct(F.lit(float(p)).alias("point"), F.col(f"d{k}").alias("density"))
                      for k, p in enumerate(points)])
    return row.select(F.inline(cells))
