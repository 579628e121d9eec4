"""Shared inputs of the jobs: parsed point tables, current ratings and
usage totals, each defined once so every job reads them the same way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlweave.operators.sampling import split_column
from mlweave.sources import feedback, landed
from mlweave.sources.tables import read_table, write_new

SVM_WIDTH = 16
LPSA_WIDTH = 8
VECTOR_WIDTH = 3


def svm_points(spark: SparkSession, tables_dir: str) -> landed.Parsed:
    """Binary points ``label x1 ... x16`` of the svm_lines table."""
    return landed.parse_dense_points(read_table(spark, tables_dir, "svm_lines"), SVM_WIDTH)


def libsvm_points(spark: SparkSession, tables_dir: str) -> landed.Parsed:
    """Dense three-class points; the width is the largest valid index."""
    sparse = landed.parse_sparse_points(read_table(spark, tables_dir, "libsvm_lines"))
    width = landed.sparse_width(sparse.rows)
    return landed.Parsed(landed.densify(sparse.rows, width), sparse.rejects, sparse.lines)


def lpsa_points(spark: SparkSession, tables_dir: str) -> landed.Parsed:
    """Regression points ``target,x1 ... x8`` of the lpsa_lines table."""
    return landed.parse_target_features(read_table(spark, tables_dir, "lpsa_lines"), LPSA_WIDTH)


def vectors(spark: SparkSession, tables_dir: str) -> landed.Parsed:
    """3-d vectors of the vector_lines table."""
    return landed.parse_vectors(read_table(spark, tables_dir, "vector_lines"), VECTOR_WIDTH)


def baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct items per non-blank basket line."""
    return landed.parse_baskets(read_table(spark, tables_dir, "baskets"))


def current_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest valid rating per user and product."""
    return feedback.current_ratings(read_table(spark, tables_dir, "ratings"))


def usage_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage total and tally count per user and product."""
    return feedback.usage_pair_totals(read_table(spark, tables_dir, "usage"))


def write(df: DataFrame, out_dir: str | None, name: str) -> None:
    """Write a job output to ``out_dir/name``; an existing folder there is
    an error, never replaced."""
    if out_dir:
        write_new(df, f"{out_dir.rstrip('/')}/{name}")


def split_part(df: DataFrame, key: str, test_fraction: float, seed: int) -> DataFrame:
    """Add ``part``: 'test' with probability ``test_fraction``, else 'train'."""
    return df.withColumn("part", split_column(F.col(key), [1.0 - test_fraction, test_fraction],
                                              ["train", "test"], seed))


# Reference SQL (DuckDB) for the parsed point tables, used by tests to state
# independently what the parsers return.  A number token matches this
# pattern and casts to a finite double.
NUMBER_SQL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TRIM = r"regexp_replace({0}, '^[ \t]+|[ \t]+$', '', 'g')"
_IS_NUM = (r"(regexp_full_match({0}, '" + NUMBER_SQL_PATTERN + r"') "
           r"AND coalesce(isfinite(TRY_CAST({0} AS DOUBLE)), false))")
_ALL_NUM = "coalesce(list_bool_and(list_transform({0}, lambda x: " + _IS_NUM.format("x") + ")), true)"

SVM_POINTS_SQL = f"""
SELECT line_id,
       CASE WHEN TRY_CAST(toks[1] AS DOUBLE) = 1 THEN 1.0 ELSE 0.0 END AS label,
       list_transform(toks[2:], lambda x: TRY_CAST(x AS DOUBLE)) AS features
FROM (SELECT line_id, {_TRIM.format('line')} AS body,
             regexp_split_to_array({_TRIM.format('line')}, '[ \\t]+') AS toks
      FROM svm_lines)
WHERE body <> '' AND len(toks) = 17 AND {_ALL_NUM.format('toks')}
  AND TRY_CAST(toks[1] AS DOUBLE) IN (0, 1)
"""

LPSA_POINTS_SQL = f"""
SELECT line_id, TRY_CAST(head AS DOUBLE) AS label,
       list_transform(toks, lambda x: TRY_CAST(x AS DOUBLE)) AS features
FROM (SELECT line_id, strpos(line, ',') AS comma,
             {_TRIM.format("substr(line, 1, strpos(line, ',') - 1)")} AS head,
             regexp_split_to_array({_TRIM.format("substr(line, strpos(line, ',') + 1)")}, '[ \\t]+') AS toks
      FROM lpsa_lines)
WHERE comma > 0 AND {_IS_NUM.format('head')} AND len(toks) = 8 AND {_ALL_NUM.format('toks')}
"""

VECTORS_SQL = f"""
SELECT line_id, list_transform(toks, lambda x: TRY_CAST(x AS DOUBLE)) AS "values"
FROM (SELECT line_id, {_TRIM.format('line')} AS body,
             regexp_split_to_array({_TRIM.format('line')}, '[ \\t]+') AS toks
      FROM vector_lines)
WHERE body <> '' AND len(toks) = 3 AND {_ALL_NUM.format('toks')}
"""

LIBSVM_POINTS_SQL = f"""
WITH t AS (
  SELECT line_id, {_TRIM.format('line')} AS body,
         regexp_split_to_array({_TRIM.format('line')}, '[ \\t]+') AS toks
  FROM libsvm_lines),
p AS (
  SELECT line_id, toks[1] AS lab, toks[2:] AS pairs,
         list_transform(toks[2:], lambda x: TRY_CAST(regexp_extract(x, '^([0-9]+):', 1) AS BIGINT)) AS idx,
         list_transform(toks[2:], lambda x: TRY_CAST(regexp_extract(x, ':(.*)$', 1) AS DOUBLE)) AS vals
  FROM t WHERE body <> ''),
v AS (
  SELECT * FROM p
  WHERE {_IS_NUM.format('lab')}
    AND coalesce(list_bool_and(list_transform(pairs, lambda x:
          regexp_full_match(x, '[0-9]+:{NUMBER_SQL_PATTERN}')
          AND coalesce(isfinite(TRY_CAST(regexp_extract(x, ':(.*)$', 1) AS DOUBLE)), false))), true)
    AND coalesce(list_bool_and(list_transform(idx, lambda i: i IS NOT NULL AND i >= 1)), true)
    AND idx = list_sort(list_distinct(idx))),
w AS (SELECT max(idx[-1]) AS width FROM v)
SELECT line_id, TRY_CAST(lab AS DOUBLE) AS label,
       list_transform(range(1, width + 1), lambda k: coalesce(vals[list_position(idx, k)], 0.0)) AS features
FROM v, w
"""
