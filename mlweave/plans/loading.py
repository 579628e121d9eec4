"""Landing jobs: text lines to typed tables, with quarantines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlweave.operators.features import labeled_points
from mlweave.plans import common
from mlweave.sources import landed
from mlweave.sources.tables import read_table, write_new
from mlweave.streaming.parsing import parse_training_lines, point_text, vector_text


def _land(parsed, out_dir, name) -> DataFrame:
    if out_dir:
        parsed.write(f"{out_dir}/{name}", f"{out_dir}/{name}_quarantine")
    return parsed.rows


def load_svm_points(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Binary points with 16 features; bad lines go to the quarantine."""
    return _land(common.svm_points(spark, tables_dir), out_dir, "svm_points")


def load_libsvm_points(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Three-class sparse lines as dense points of the widest valid index."""
    return _land(common.libsvm_points(spark, tables_dir), out_dir, "libsvm_points")


def load_lpsa_points(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Regression lines ``target,x1 ... x8``."""
    return _land(common.lpsa_points(spark, tables_dir), out_dir, "lpsa_points")


def load_vectors(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unlabelled 3-d vectors."""
    return _land(common.vectors(spark, tables_dir), out_dir, "vectors")


def landed_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed point or vector line that does not parse, with the
    table it came from and the reason: ``source, line_id, file_name,
    line_no, line, reason``."""
    parsed = {"svm_lines": common.svm_points(spark, tables_dir),
              "libsvm_lines": _landed_sparse(spark, tables_dir),
              "lpsa_lines": common.lpsa_points(spark, tables_dir),
              "vector_lines": common.vectors(spark, tables_dir)}
    out = None
    for source, p in parsed.items():
        part = p.rejects.select(F.lit(source).alias("source"), "line_id", "file_name",
                                "line_no", "line", "reason")
        out = part if out is None else out.unionByName(part)
    return out


def _landed_sparse(spark: SparkSession, tables_dir: str) -> landed.Parsed:
    """Sparse three-class lines before densifying (rows and quarantine)."""
    return landed.parse_sparse_points(read_table(spark, tables_dir, "libsvm_lines"))


def load_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct items per non-blank basket line, in first-seen order."""
    return common.baskets(spark, tables_dir)


def export_points_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Binary points as ``(y,[x1,...])`` training lines for seeding a
    training folder; doubles are written in a form that reads back exactly."""
    pts = common.svm_points(spark, tables_dir).rows
    lines = pts.select("line_id", point_text(F.col("label"), F.col("features")).alias("line"))
    if out_dir:
        write_new(lines.select("line"), f"{out_dir.rstrip('/')}/points_text", "text")
    return lines


def export_points_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary points read back from their exported lines, each marked with
    whether it is ``same`` as the point it came from, to the last bit."""
    read = parse_training_lines(export_points_text(spark, tables_dir), common.SVM_WIDTH, binary=True)
    valid = F.col("reason").isNull()
    # Doubles are written in their shortest exact form, so equal text means equal bits.
    same = valid & (point_text(F.col("label"), F.col("features")) == F.col("line"))
    return read.select("line_id", F.when(valid, F.col("label")).alias("label"),
                       F.when(valid, F.col("features")).alias("features"),
                       F.coalesce(same, F.lit(False)).alias("same"))


def seed_training_folders(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Regression points and 3-d vectors as lines that the online linear and
    k-means learners read; with ``out_dir`` each model's lines are written to
    its training folder, ``out_dir/<model>/train``."""
    points = common.lpsa_points(spark, tables_dir).rows.select(
        F.lit("linear").alias("model"), "line_id", point_text(F.col("label"), F.col("features")).alias("line"))
    vectors = common.vectors(spark, tables_dir).rows.select(
        F.lit("kmeans").alias("model"), "line_id", vector_text(F.col("values")).alias("line"))
    if out_dir:
        for model, lines in (("linear", points), ("kmeans", vectors)):
            write_new(lines.select("line"), f"{out_dir.rstrip('/')}/{model}/train", "text")
    return points.union(vectors)


def random_split_points(spark: SparkSession, tables_dir: str, seed: int = 13) -> DataFrame:
    """Each binary point to 'test' with probability 0.3, else 'train'."""
    pts = common.svm_points(spark, tables_dir).rows
    return common.split_part(pts, "line_id", 0.3, seed).select("line_id", "part")


def assemble_labeled_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations as points: category as the label, [x, y] as features."""
    obs = read_table(spark, tables_dir, "observations")
    return labeled_points(obs, "obs_id", "category", ["x", "y"])


# Reference SQL (DuckDB) stating what each landing job returns.
LOAD_SVM_POINTS_SQL = common.SVM_POINTS_SQL
LOAD_LPSA_POINTS_SQL = common.LPSA_POINTS_SQL
LOAD_VECTORS_SQL = common.VECTORS_SQL
LOAD_LIBSVM_POINTS_SQL = common.LIBSVM_POINTS_SQL

LOAD_BASKETS_SQL = r"""
SELECT basket_id, list_filter(toks, lambda x, i: list_position(toks, x) = i) AS items
FROM (SELECT basket_id, regexp_split_to_array(body, '[ \t]+') AS toks
      FROM (SELECT basket_id,
                   regexp_replace(line, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS body
            FROM baskets)
      WHERE body <> '')
"""

ASSEMBLE_LABELED_POINTS_SQL = """
SELECT obs_id, CAST(category AS DOUBLE) AS label, [x, y] AS features
FROM observations
WHERE category IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
"""

_NUM = common.NUMBER_SQL_PATTERN
_BODY = r"regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g')"
_TOKS = rf"regexp_split_to_array({_BODY}, '[ \t]+')"
_FINITE = "coalesce(list_bool_and(list_transform({0}, lambda x: isfinite(TRY_CAST(x AS DOUBLE)))), true)"


def _fields_sql(n: int) -> str:
    return rf"'{_NUM}([ \t]+{_NUM}){{{n - 1}}}'"


_TAIL_TOKS = r"regexp_split_to_array(t, '[ \t]+')"

_LANDED_LINE_REASONS_SQL = rf"""
SELECT 'svm_lines' AS source, line_id, file_name, line_no, line,
       CASE WHEN {_BODY} = '' THEN 'blank'
            WHEN len({_TOKS}) <> 17 THEN 'field_count'
            WHEN NOT regexp_full_match({_BODY}, {_fields_sql(17)}) OR NOT {_FINITE.format(_TOKS)} THEN 'bad_number'
            WHEN TRY_CAST({_TOKS}[1] AS DOUBLE) NOT IN (0, 1) THEN 'bad_label' END AS reason
FROM svm_lines
UNION ALL
SELECT 'libsvm_lines', line_id, file_name, line_no, line,
       CASE WHEN {_BODY} = '' THEN 'blank'
            WHEN NOT (regexp_full_match({_TOKS}[1], '{_NUM}')
                      AND coalesce(isfinite(TRY_CAST({_TOKS}[1] AS DOUBLE)), false)) THEN 'bad_label'
            WHEN NOT regexp_full_match({_BODY}, '\S+([ \t]+[0-9]+:{_NUM})*') THEN 'bad_pair'
            WHEN len({_TOKS}) > 1 AND NOT {_FINITE.format("list_transform(" + _TOKS + "[2:], lambda t: regexp_extract(t, ':(.*)$', 1))")} THEN 'bad_number'
            WHEN len({_TOKS}) > 1 AND NOT coalesce(list_bool_and(list_transform({_TOKS}[2:], lambda t:
                     coalesce(TRY_CAST(regexp_extract(t, '^([0-9]+):', 1) AS BIGINT) >= 1, false))), true) THEN 'bad_index'
            WHEN len({_TOKS}) > 1 AND list_transform({_TOKS}[2:], lambda t: TRY_CAST(regexp_extract(t, '^([0-9]+):', 1) AS BIGINT))
                 <> list_sort(list_distinct(list_transform({_TOKS}[2:], lambda t: TRY_CAST(regexp_extract(t, '^([0-9]+):', 1) AS BIGINT))))
                 THEN 'index_order' END
FROM libsvm_lines
UNION ALL
SELECT 'lpsa_lines', line_id, file_name, line_no, line,
       CASE WHEN {_BODY} = '' THEN 'blank'
            WHEN strpos(line, ',') = 0 THEN 'no_comma'
            WHEN NOT (regexp_full_match(h, '{_NUM}') AND coalesce(isfinite(TRY_CAST(h AS DOUBLE)), false)) THEN 'bad_label'
            WHEN len({_TAIL_TOKS}) <> 8 THEN 'field_count'
            WHEN NOT regexp_full_match(t, {_fields_sql(8)}) OR NOT {_FINITE.format(_TAIL_TOKS)} THEN 'bad_number' END
FROM (SELECT *, regexp_replace(substr(line, 1, strpos(line, ',') - 1), '^[ \t]+|[ \t]+$', '', 'g') AS h,
             regexp_replace(substr(line, strpos(line, ',') + 1), '^[ \t]+|[ \t]+$', '', 'g') AS t
      FROM lpsa_lines)
UNION ALL
SELECT 'vector_lines', line_id, file_name, line_no, line,
       CASE WHEN {_BODY} = '' THEN 'blank'
            WHEN len({_TOKS}) <> 3 THEN 'field_count'
            WHEN NOT regexp_full_match({_BODY}, {_fields_sql(3)}) OR NOT {_FINITE.format(_TOKS)} THEN 'bad_number' END
FROM vector_lines
"""
LANDED_LINE_QUARANTINE_SQL = f"SELECT * FROM ({_LANDED_LINE_REASONS_SQL}) WHERE reason IS NOT NULL"
