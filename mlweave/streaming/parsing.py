"""Parsing streamed point lines: ``(y,[x,...])`` labelled points and
``[x,...]`` or ``(d,[i,...],[v,...])`` vectors, as Spark SQL expressions
usable on batch and streaming DataFrames alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mlweave.functions.numbers import NUMBER_BODY

_S = r"\s*"
_NUM = "(?:" + NUMBER_BODY.replace("(", "(?:") + ")"
_LIST = r"\[" + _S + "(?:" + _NUM + _S + "(?:," + _S + _NUM + _S + ")*)?" + r"\]"
_INT_LIST = r"\[" + _S + r"(?:[0-9]+" + _S + r"(?:," + _S + r"[0-9]+" + _S + r")*)?\]"
DENSE = _LIST
SPARSE = r"\(" + _S + "[0-9]+" + _S + "," + _S + _INT_LIST + _S + "," + _S + _LIST + _S + r"\)"
VECTOR = "(?:" + DENSE + "|" + SPARSE + ")"
LABELED = r"^" + _S + r"\(" + _S + "(" + _NUM + ")" + _S + "," + _S + "(" + VECTOR + ")" + _S + r"\)" + _S + r"\z"


def _stage(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that later ones can use without computing them again:
    plain projections would be merged and repeat every expression."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def _numbers(inner: Column) -> Column:
    """The numbers between a pair of brackets, already known to be well formed."""
    return F.when(inner.rlike(r"\A\s*\z"), F.array().cast("array<double>")).otherwise(
        F.split(inner, ",").try_cast("array<double>"))


def _with_values(df: DataFrame, text: Column, width: Column, out: str) -> DataFrame:
    """Add ``out``: the dense values of the vector literal ``text`` (null when
    it is not one), or null when a value is not finite or a sparse index
    repeats or is out of range.  A sparse vector that declares more than
    ``width`` values is cut after one more, which tells that it is too wide
    without building it."""
    df = _stage(df, _lists=F.regexp_extract_all(text, F.lit(r"\[([^\]]*)\]"), 1),
                _size=F.regexp_extract(text, r"^\s*\(\s*([0-9]+)", 1).try_cast("int"))
    df = _stage(df, _first=_numbers(F.try_element_at("_lists", F.lit(1))),
                _second=_numbers(F.try_element_at("_lists", F.lit(2))))
    idx, vals, size = F.col("_first").try_cast("array<int>"), F.col("_second"), F.col("_size")
    df = _stage(df, _sound=(F.size(idx) == F.size(vals)) & (F.size(F.array_distinct(idx)) == F.size(idx))
                & F.forall(idx, lambda i: i.isNotNull() & (i >= 0) & (i < size)))
    cells = F.when(F.col("_sound"), F.map_from_arrays(idx, vals))
    sparse = F.when(F.col("_sound"), F.when(size == 0, F.array().cast("array<double>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.greatest(F.least(size - 1, width), F.lit(0))),
        lambda k: F.coalesce(F.element_at(cells, k), F.lit(0.0)))))
    df = _stage(df, _values=F.when(F.size("_lists") == 1, F.col("_first")).otherwise(sparse))
    finite = F.forall("_values", lambda v: v.isNotNull() & (F.abs(v) < F.lit(float("inf"))))
    return _stage(df, **{out: F.when(finite, F.col("_values"))}).drop(
        "_lists", "_size", "_first", "_second", "_sound", "_values")


def point_text(label: Column, features: Column) -> Column:
    """``(y,[x1,...])`` with no spaces; doubles written in their shortest
    round-tripping form."""
    return F.concat(F.lit("("), label.cast("string"), F.lit(",["),
                    F.array_join(F.transform(features, lambda v: v.cast("string")), ","),
                    F.lit("])"))


def vector_text(values: Column) -> Column:
    return F.concat(F.lit("["), F.array_join(F.transform(values, lambda v: v.cast("string")), ","),
                    F.lit("]"))


def parse_lines(lines: DataFrame, width, labelled, binary) -> DataFrame:
    """Read every line once.  Where ``labelled`` holds it must be a
    ``(y,vector)`` point with a finite label (0 or 1 where ``binary`` holds),
    elsewhere a vector; both need exactly ``width`` values.  The arguments are
    constants or per-row columns.  Adds ``label``, ``values`` and a ``reason``
    (null for valid lines)."""
    width, labelled, binary = (c if isinstance(c, Column) else F.lit(c) for c in (width, labelled, binary))
    line = F.col("line")
    halves = F.split(line, ",", 2)  # a label holds no comma
    df = _stage(lines, _text=F.when(labelled, F.when(line.rlike(LABELED), halves[1]))
                .when(F.trim(line).rlike("^" + VECTOR + r"\z"), line),
                _y=F.when(labelled, F.regexp_replace(halves[0], r"[\s(]+", "").try_cast("double")))
    df = _with_values(df, F.col("_text"), width, "values")
    y = F.when(F.col("values").isNotNull() & (F.abs("_y") < F.lit(float("inf"))),
               F.when(F.col("_y") == 0.0, 0.0).otherwise(F.col("_y")))
    df = _stage(df, label=y)
    reason = (F.when(F.col("values").isNull() | (labelled & F.col("label").isNull()), F.lit("malformed"))
              .when(F.size("values") != width, F.lit("width"))
              .when(labelled & binary & ~F.col("label").isin(0.0, 1.0), F.lit("bad_label")))
    return _stage(df, reason=reason).drop("_text", "_y")


def parse_training_lines(lines: DataFrame, width, binary) -> DataFrame:
    """Labelled points: adds ``label``, ``features`` and ``reason``."""
    return parse_lines(lines, width, True, binary).withColumnRenamed("values", "features")


def parse_vector_lines(lines: DataFrame, width) -> DataFrame:
    """Vectors: adds ``values`` and ``reason``."""
    return parse_lines(lines, width, False, False).drop("label")
