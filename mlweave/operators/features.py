"""Feature building: labelled points, tokens, hashed term counts and
document numbering."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mlweave.functions.numbers import WHITESPACE
from mlweave.operators.ordering import ordinal_positions


def labeled_points(df: DataFrame, id_col: str, label_col: str,
                   feature_cols: list[str]) -> DataFrame:
    """``(id, label, features)`` from scalar columns; rows with a null label
    or feature are left out, NaN is kept."""
    cond = F.col(label_col).isNotNull()
    for c in feature_cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond).select(
        F.col(id_col), F.col(label_col).cast("double").alias("label"),
        F.array(*[F.col(c).cast("double") for c in feature_cols]).alias("features"))


def tokenize_column(text: Column) -> Column:
    """Lower-case, then split at every single white-space character
    (space, tab, LF, VT, FF, CR).  Leading and inner empty tokens stay,
    trailing ones go; '' gives [''] and separators alone give []."""
    # Sigma is lowered apart: at the end of a word F.lower would write it differently.
    lowered = F.lower(F.translate(text, "\u03a3", "\u03c3"))
    body = F.regexp_replace(lowered, WHITESPACE + r"+\z", "")
    return (F.when(text == "", F.array(F.lit("")))
            .when(body == "", F.array().cast("array<string>"))
            .otherwise(F.split(body, WHITESPACE, -1)))


def tokenize(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             out_col: str = "tokens") -> DataFrame:
    """One row per document with non-null text and its tokens."""
    return (docs.filter(F.col(text_col).isNotNull())
            .select(F.col(id_col), tokenize_column(F.col(text_col)).alias(out_col)))


def hashed_counts(tokens: DataFrame, num_features: int, tokens_col: str = "tokens",
                  out_col: str = "features") -> DataFrame:
    """Term counts in ``num_features`` buckets (MurmurHash3, seed 42, of the
    UTF-8 bytes) as a sparse vector column."""
    return HashingTF(inputCol=tokens_col, outputCol=out_col,
                     numFeatures=num_features).transform(tokens)


def hashed_counts_long(tokens: DataFrame, num_features: int, id_col: str = "doc_id",
                       tokens_col: str = "tokens") -> DataFrame:
    """``(id, bucket, count)`` for every non-empty bucket of a document."""
    vec = hashed_counts(tokens, num_features, tokens_col, "_tf")
    return (vec.select(id_col, F.posexplode(vector_to_array("_tf")).alias("bucket", "count"))
            .filter(F.col("count") > 0)
            .withColumn("bucket", F.col("bucket").cast("int")))


def assign_doc_ids(docs: DataFrame, id_col: str = "doc_id", out_col: str = "seq") -> DataFrame:
    """Consecutive numbers from 0 in ascending ``id_col`` order (ids are
    assumed unique): ``seq`` is the number of documents with a smaller id."""
    return ordinal_positions(docs.select(id_col), id_col, out_col)


def union_points(new: DataFrame, previous: DataFrame) -> DataFrame:
    """Bag union of new and earlier points by column name; duplicates stay."""
    return new.unionByName(previous)
