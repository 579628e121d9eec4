"""Parsers for landed text files, one row per line.

Input tables carry ``line_id`` (unique), ``file_name``, ``line_no`` and the
raw ``line``.  Each parser returns a :class:`Parsed` pair: the typed rows of
valid lines, and a quarantine table of every other line with the reason it
was set aside.  Together they account for every input line exactly once.

All parsing is done with Spark SQL string and array functions: a narrow,
code-generated projection over the scan, with no shuffle and no Python per
row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mlweave.functions.numbers import BLANKS, NUMBER_BODY, strip_blanks, to_number

QUARANTINE_COLUMNS = ["line_id", "file_name", "line_no", "line", "reason"]


@dataclass
class Parsed:
    """Valid rows and quarantined lines of one landed table."""

    rows: DataFrame
    rejects: DataFrame
    lines: DataFrame          # both, as parsed

    def write(self, rows_path: str, rejects_path: str) -> None:
        """Write rows and quarantine to new folders (existing ones are an
        error, never replaced).  The lines are parsed once for both."""
        self.lines.persist()
        self.rows.write.mode("errorifexists").parquet(rows_path)
        self.rejects.write.mode("errorifexists").parquet(rejects_path)
        self.lines.unpersist()


def _split(staged: DataFrame, reason: Column, row_cols: list) -> Parsed:
    tagged = staged.withColumn("reason", reason)
    rows = tagged.filter(F.col("reason").isNull()).select(*row_cols)
    cols = [c for c in QUARANTINE_COLUMNS if c in tagged.columns]
    rejects = tagged.filter(F.col("reason").isNotNull()).select(*cols)
    return Parsed(rows, rejects, tagged)


def _fields_pattern(n: int) -> str:
    """A whole trimmed line of exactly ``n`` numbers separated by blanks."""
    return f"^{NUMBER_BODY}({BLANKS}+{NUMBER_BODY}){{{n - 1}}}\\z"


def _finite(values: Column) -> Column:
    """All elements finite (no element overflowed to an infinity)."""
    inf = F.lit(float("inf"))
    return (F.array_max(values) < inf) & (F.array_min(values) > -inf)


def parse_dense_points(lines: DataFrame, n_features: int,
                       binary_label: bool = True) -> Parsed:
    """``label x1 ... xd`` lines: exactly ``d + 1`` numbers; with
    ``binary_label`` the label must equal 0 or 1.

    The whole trimmed line is checked by one regular expression and the
    split tokens are cast as one array, so the parse is a code-generated
    projection without per-token lambdas."""
    body = strip_blanks(F.col("line"))
    staged = (lines.withColumn("_body", body)
              .withColumn("_vals", F.split("_body", f"{BLANKS}+").try_cast("array<double>")))
    vals = F.col("_vals")
    label = vals[0]
    reason = (F.when(F.col("_body") == "", F.lit("blank"))
              .when(F.size(vals) != n_features + 1, F.lit("field_count"))
              .when(~F.col("_body").rlike(_fields_pattern(n_features + 1)) | ~_finite(vals),
                    F.lit("bad_number")))
    if binary_label:
        reason = reason.when(~label.isin(0.0, 1.0), F.lit("bad_label"))
    staged = staged.withColumn("label", F.when(label == 1.0, 1.0).otherwise(0.0)
                               if binary_label else label)
    staged = staged.withColumn("features", F.slice(vals, 2, n_features))
    return _split(staged, reason, ["line_id", "label", "features"])


_PAIRS_LINE = rf"^\S+({BLANKS}+[0-9]+:{NUMBER_BODY})*\z"


def parse_sparse_points(lines: DataFrame) -> Parsed:
    """``label index:value ...`` lines with 1-based, strictly increasing
    indices.  Rows hold the label and the sparse indices and values; see
    :func:`densify` for fixed-width dense features."""
    body = strip_blanks(F.col("line"))
    staged = (lines.withColumn("_body", body)
              .withColumn("_label", to_number(F.split(F.col("_body"), f"{BLANKS}+")[0]))
              .withColumn("indices", F.regexp_extract_all(
                  F.col("_body"), F.lit(f"{BLANKS}([0-9]+):"), 1).try_cast("array<bigint>"))
              .withColumn("values", F.regexp_extract_all(
                  F.col("_body"), F.lit(f":({NUMBER_BODY})"), 1).try_cast("array<double>")))
    idx, vals = F.col("indices"), F.col("values")
    reason = (F.when(F.col("_body") == "", F.lit("blank"))
              .when(F.col("_label").isNull(), F.lit("bad_label"))
              .when(~F.col("_body").rlike(_PAIRS_LINE), F.lit("bad_pair"))
              .when(F.size(vals) > 0, F.when(~_finite(vals), F.lit("bad_number"))
                    .when((F.size(F.array_compact(idx)) != F.size(idx)) | (F.array_min(idx) < 1),
                          F.lit("bad_index"))
                    .when(F.array_sort(F.array_distinct(idx)) != idx, F.lit("index_order"))))
    staged = staged.withColumn("label", F.col("_label"))
    return _split(staged, reason, ["line_id", "label", "indices", "values"])


def sparse_width(sparse_rows: DataFrame) -> int:
    """The largest index over all rows (0 when there are none)."""
    width = sparse_rows.agg(F.max(F.try_element_at("indices", F.lit(-1)))).first()[0]
    return int(width or 0)


def densify(sparse_rows: DataFrame, width: int) -> DataFrame:
    """Dense ``features`` of length ``width``; absent indices hold 0.0."""
    lookup = F.map_from_arrays("indices", "values")
    dense = F.transform(F.sequence(F.lit(1), F.lit(max(width, 1)).cast("bigint")),
                        lambda k: F.coalesce(F.element_at(lookup, k), F.lit(0.0)))
    if width == 0:
        dense = F.array().cast("array<double>")
    return sparse_rows.select("line_id", "label", dense.alias("features"))


def parse_target_features(lines: DataFrame, n_features: int) -> Parsed:
    """``target,x1 x2 ... xd`` lines, cut at the first comma."""
    comma = F.instr(F.col("line"), ",")
    head = strip_blanks(F.substring_index(F.col("line"), ",", 1))
    tail = strip_blanks(F.expr("substring(line, instr(line, ',') + 1)"))
    staged = (lines.withColumn("_head", head).withColumn("_tail", tail)
              .withColumn("_vals", F.split("_tail", f"{BLANKS}+").try_cast("array<double>")))
    vals = F.col("_vals")
    reason = (F.when(strip_blanks(F.col("line")) == "", F.lit("blank"))
              .when(comma == 0, F.lit("no_comma"))
              .when(to_number(F.col("_head")).isNull(), F.lit("bad_label"))
              .when(F.size(vals) != n_features, F.lit("field_count"))
              .when(~F.col("_tail").rlike(_fields_pattern(n_features)) | ~_finite(vals),
                    F.lit("bad_number")))
    staged = staged.withColumn("label", to_number(F.col("_head"))).withColumn("features", vals)
    return _split(staged, reason, ["line_id", "label", "features"])


def parse_vectors(lines: DataFrame, width: int) -> Parsed:
    """Lines of exactly ``width`` numbers separated by spaces or tabs."""
    staged = (lines.withColumn("_body", strip_blanks(F.col("line")))
              .withColumn("_vals", F.split("_body", f"{BLANKS}+").try_cast("array<double>")))
    vals = F.col("_vals")
    reason = (F.when(F.col("_body") == "", F.lit("blank"))
              .when(F.size(vals) != width, F.lit("field_count"))
              .when(~F.col("_body").rlike(_fields_pattern(width)) | ~_finite(vals),
                    F.lit("bad_number")))
    staged = staged.withColumn("values", vals)
    return _split(staged, reason, ["line_id", "values"])


_INT = "[+-]?[0-9]+"


def parse_rating_lines(lines: DataFrame, keys: tuple[str, ...] = ("line_id",),
                       bounds: tuple[float, float] | None = None) -> Parsed:
    """``user,product,value`` lines (explicit ratings or usage counts):
    two integer ids and a finite number, within ``bounds`` if given, spaces
    around fields allowed.  Rows keep the columns ``keys`` of their line."""
    fields = F.split(F.col("line"), ",")
    f = [strip_blanks(fields[k]) for k in range(3)]
    staged = lines.withColumn("_n", F.size(fields))
    reason = (F.when(strip_blanks(F.col("line")) == "", F.lit("blank"))
              .when(F.col("_n") != 3, F.lit("field_count"))
              .when(~f[0].rlike(f"^{_INT}\\z") | ~f[1].rlike(f"^{_INT}\\z")
                    | f[0].try_cast("bigint").isNull() | f[1].try_cast("bigint").isNull(),
                    F.lit("bad_id"))
              .when(to_number(f[2]).isNull(), F.lit("bad_number")))
    if bounds:
        reason = reason.when(~to_number(f[2]).between(*bounds), F.lit("out_of_range"))
    staged = staged.select("*", f[0].try_cast("bigint").alias("user_id"),
                           f[1].try_cast("bigint").alias("product_id"),
                           to_number(f[2]).alias("rating"))
    return _split(staged, reason, [*keys, "user_id", "product_id", "rating"])


def parse_baskets(baskets: DataFrame, id_col: str = "basket_id",
                  line_col: str = "line") -> DataFrame:
    """One row per non-blank line: the distinct items in order of first
    appearance.  Items are compared exactly, with no normalisation."""
    trimmed = F.regexp_replace(F.col(line_col), "^\\s+|\\s+$", "")
    return (baskets.withColumn("_trim", trimmed)
            .filter(F.col("_trim") != "")
            .select(F.col(id_col).alias("basket_id"),
                    F.array_distinct(F.split("_trim", "[ \\t]+")).alias("items")))
