"""Statistics, hypothesis tests, sampling and generated random columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlweave.operators import sampling, stats
from mlweave.plans import common
from mlweave.sources import feedback, landed
from mlweave.sources.tables import read_table, write_once

# Expected category proportions of the goodness-of-fit test, categories 1..6.
EXPECTED_CATEGORY_WEIGHTS = {1: 0.30, 2: 0.25, 3: 0.20, 4: 0.12, 5: 0.08, 6: 0.05}
# Sampling fractions per stratum; other strata are not sampled.
STRATUM_FRACTIONS = {"north": 0.2, "south": 0.3}
DENSITY_POINTS = [-1.0, 0.0, 1.0, 2.0]


def _obs(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "observations")


def column_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-dimension count, max, min, L1, L2, sample variance and non-zeros of the vectors."""
    return stats.column_summary(common.vectors(spark, tables_dir).rows, "values",
                                common.VECTOR_WIDTH)


def pearson_corr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of the observations' x and y over finite pairs."""
    return stats.pearson_corr(_obs(spark, tables_dir), "x", "y")


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16 x 16 Pearson matrix of the binary points' features."""
    return stats.correlation_matrix(common.svm_points(spark, tables_dir).rows, "features",
                                    common.SVM_WIDTH)


def chisq_uniform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goodness of fit of observation categories against equal frequencies."""
    return stats.chisq_uniform(_obs(spark, tables_dir), "category")


def chisq_expected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goodness of fit of observation categories against given proportions."""
    return stats.chisq_expected(_obs(spark, tables_dir), "category", EXPECTED_CATEGORY_WEIGHTS)


def chisq_independence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Independence of observation stratum and category."""
    return stats.chisq_independence(_obs(spark, tables_dir), "stratum", "category")


def chisq_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Independence of each three-class feature from the label."""
    points = landed.parse_sparse_points(read_table(spark, tables_dir, "libsvm_lines")).rows
    return stats.chisq_sparse_features(points, landed.sparse_width(points))


def ks_test_normal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kolmogorov-Smirnov test of x against the standard normal."""
    return stats.ks_test_normal(_obs(spark, tables_dir), "x")


def kernel_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of x at four points, bandwidth 1."""
    return stats.kernel_density(_obs(spark, tables_dir), "x", DENSITY_POINTS, 1.0)


def sample_by_key(spark: SparkSession, tables_dir: str, seed: int = 17) -> DataFrame:
    """Bernoulli sample of north (0.2) and south (0.3) observations."""
    return sampling.sample_by_key(_obs(spark, tables_dir), "stratum", "obs_id",
                                  STRATUM_FRACTIONS, seed).select("obs_id", "stratum")


def sample_by_key_exact(spark: SparkSession, tables_dir: str, seed: int = 17) -> DataFrame:
    """Exactly ceil(fraction x size) observations of north and south."""
    return sampling.sample_by_key_exact(_obs(spark, tables_dir), "stratum", "obs_id",
                                        STRATUM_FRACTIONS, seed).select("obs_id", "stratum")


def random_normal_column(spark: SparkSession, tables_dir: str, seed: int = 19) -> DataFrame:
    """One standard normal draw per observation row, ids 0..n-1."""
    n = _obs(spark, tables_dir).count()
    return sampling.random_normal_column(spark, n, seed)


def random_keyed_uniform(spark: SparkSession, tables_dir: str, seed: int = 23) -> DataFrame:
    """Ten uniform draws for each distinct stratum."""
    return sampling.random_keyed_uniform(_obs(spark, tables_dir), "stratum", 10, seed)


def usage_pair_totals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One total count and tally count per user and product."""
    totals = common.usage_totals(spark, tables_dir)
    common.write(totals, out_dir, "usage_pair_totals")
    return totals


def chisq_weighted_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether product usage is spread evenly over weekdays: summed counts
    against equal frequencies ('equal') and against the number of dates with
    tallies on each weekday ('days')."""
    tallies = read_table(spark, tables_dir, "usage").select("usage_id", "day", "count").dropDuplicates(["usage_id"])
    dates = tallies.filter("day is not null").groupBy(F.to_date("day").alias("date")).agg(F.sum("count").alias("used"))
    weekdays = dates.groupBy(F.weekday("date")).agg(F.sum("used").alias("used"), F.count(F.lit(1)).alias("dates")).cache()
    tests = [stats.chisq_frequencies(weekdays, "used", expected).select(F.lit(name).alias("test"), "*")
             for name, expected in (("equal", None), ("days", "dates"))]
    weekdays.unpersist()
    return tests[0].union(tests[1])


def ratings_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows that can never become current (null rating, or outside
    1..5), once per rating_id, with the reason."""
    return feedback.rating_rejects(read_table(spark, tables_dir, "ratings")).select(
        "rating_id", "user_id", "product_id", "rating", "rated_at", "reason")


def current_ratings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The latest valid rating per user and product.

    With ``out_dir`` the landed rows are upserted into the versioned table
    ``out_dir/current_ratings``: version n + 1 is merged from version n and
    the landed rows, and appears only when it is complete.  Invalid rows go to
    ``out_dir/ratings_quarantine``.  A run that changes no rating adds no
    version."""
    ratings = read_table(spark, tables_dir, "ratings")
    current = feedback.current_ratings(ratings)
    if not out_dir:
        return current
    target = f"{out_dir.rstrip('/')}/current_ratings"
    version = 0
    try:
        versions = spark.read.parquet(target)
        version = int(versions.agg(F.max("version")).first()[0])
        latest = versions.filter(F.col("version") == version).drop("version")
        current = feedback.merge_current_ratings(latest, ratings).select(latest.columns)
        if current.exceptAll(latest).isEmpty():  # a merge never loses a pair
            return latest
    except Exception as err:  # the first run finds no table
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
    rejects = feedback.rating_rejects(ratings)
    write_once(rejects, f"{out_dir.rstrip('/')}/ratings_quarantine/version={version + 1}")
    write_once(current, f"{target}/version={version + 1}")
    return spark.read.parquet(f"{target}/version={version + 1}")


# Reference SQL (DuckDB) for the statistics whose result SQL can state.
CURRENT_RATINGS_SQL = """
SELECT user_id, product_id, rating, rated_at, rating_id
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, product_id
                                   ORDER BY rated_at DESC, rating_id DESC) AS rn
      FROM (SELECT DISTINCT * FROM ratings
            WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5))
WHERE rn = 1
"""

RATINGS_QUARANTINE_SQL = """
SELECT DISTINCT rating_id, user_id, product_id, rating, rated_at,
       CASE WHEN rating IS NULL THEN 'null_rating' ELSE 'out_of_range' END AS reason
FROM ratings
WHERE rating IS NULL OR isnan(rating) OR rating < 1 OR rating > 5
"""

USAGE_PAIR_TOTALS_SQL = """
SELECT user_id, product_id, sum("count") AS total_count, count(*) AS tallies
FROM (SELECT DISTINCT usage_id, user_id, product_id, "count" FROM usage
      WHERE product_id IS NOT NULL)
GROUP BY user_id, product_id
"""

COLUMN_SUMMARY_SQL = f"""
SELECT CAST(dim AS INTEGER) AS dim, count(*) AS count, max(x) AS max, min(x) AS min,
       sum(abs(x)) AS l1, sqrt(sum(x * x)) AS l2, var_samp(x) AS variance,
       count(*) FILTER (WHERE x <> 0) AS nonzeros
FROM (SELECT unnest(range(3)) AS dim, unnest("values") AS x FROM ({common.VECTORS_SQL}))
GROUP BY dim
"""

PEARSON_CORR_SQL = """
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN greatest(-1.0, least(1.0, covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y))))
       END AS r
FROM observations
WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)
"""

CORRELATION_MATRIX_SQL = f"""
WITH p AS (SELECT line_id, features FROM ({common.SVM_POINTS_SQL})),
e AS (SELECT line_id, unnest(range(16)) AS k, unnest(features) AS v FROM p),
s AS (SELECT k, stddev_samp(v) AS sd, min(v) < max(v) AS varying FROM e GROUP BY k),
c AS (SELECT a.k AS i, b.k AS j, covar_samp(a.v, b.v) AS cov
      FROM e a JOIN e b ON a.line_id = b.line_id GROUP BY a.k, b.k)
SELECT CAST(c.i AS INTEGER) AS i, CAST(c.j AS INTEGER) AS j,
       CASE WHEN sa.varying AND sb.varying AND (SELECT count(*) FROM p) >= 2
            THEN CASE WHEN c.i = c.j THEN 1.0
                      ELSE greatest(-1.0, least(1.0, c.cov / (sa.sd * sb.sd))) END
       END AS corr
FROM c JOIN s sa ON sa.k = c.i JOIN s sb ON sb.k = c.j
"""

KERNEL_DENSITY_SQL = """
SELECT unnest(points) AS point, unnest(densities) AS density
FROM (SELECT CAST([-1.0, 0.0, 1.0, 2.0] AS DOUBLE[]) AS points,
             [avg(exp(-0.5 * (-1.0 - x) * (-1.0 - x)) / sqrt(2 * pi())),
              avg(exp(-0.5 * (0.0 - x) * (0.0 - x)) / sqrt(2 * pi())),
              avg(exp(-0.5 * (1.0 - x) * (1.0 - x)) / sqrt(2 * pi())),
              avg(exp(-0.5 * (2.0 - x) * (2.0 - x)) / sqrt(2 * pi()))] AS densities
      FROM observations WHERE x IS NOT NULL AND NOT isnan(x))
"""
