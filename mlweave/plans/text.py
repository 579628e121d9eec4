"""Text jobs: tokens, hashed term counts, document numbering, classifiers
and topic models over the text documents."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlweave.operators import clustering, features, tuning
from mlweave.plans import common
from mlweave.sources.tables import read_table


def _docs(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "text_docs")


def tokenize_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased tokens of each text, split at single white-space characters."""
    return features.tokenize(_docs(spark, tables_dir))


def hashing_tf(spark: SparkSession, tables_dir: str, buckets: int = 10) -> DataFrame:
    """Token counts of each document in ten MurmurHash3 buckets."""
    return features.hashed_counts_long(features.tokenize(_docs(spark, tables_dir)), buckets)


def assign_doc_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive numbers from 0 in document id order."""
    return features.assign_doc_ids(_docs(spark, tables_dir))


def _tokens_with_labels(spark, tables_dir) -> DataFrame:
    docs = _docs(spark, tables_dir).filter(F.col("text").isNotNull())
    return docs.select("doc_id", "text", "label",
                       features.tokenize_column(F.col("text")).alias("tokens"))


def text_classifier_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Logistic regression (intercept, 20 iterations, L2 0.01) on term counts
    in 10 hash buckets; scores every unlabelled document."""
    docs = _tokens_with_labels(spark, tables_dir)
    pipeline, _, _ = tuning.text_logistic_pipeline(max_iter=20, reg=0.01, num_features=10)
    model = pipeline.fit(docs.filter(F.col("label").isNotNull()))
    scored = model.transform(docs.filter(F.col("label").isNull())).select(
        "doc_id", "text", vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("double").alias("prediction"))
    common.write(scored, out_dir, "scored_documents")
    return scored


def text_cross_validation_job(spark: SparkSession, tables_dir: str, seed: int = 11,
                              out_dir: str | None = None) -> DataFrame:
    """Five-fold cross-validated AUC for bucket counts {10, 100, 1000} x L2
    penalty {0.1, 0.01}; the best candidate is refitted on all labelled
    documents and scores the unlabelled ones."""
    buckets = [10, 100, 1000]
    docs = tuning.with_hashed_counts(_tokens_with_labels(spark, tables_dir), buckets)
    labelled = docs.filter(F.col("label").isNotNull())
    model, rows = tuning.cross_validate_text(labelled, buckets, [0.1, 0.01],
                                             folds=5, max_iter=10, seed=seed)
    if out_dir:
        scored = model.bestModel.transform(docs.filter(F.col("label").isNull())).select(
            "doc_id", "text", vector_to_array("probability")[1].alias("probability"),
            F.col("prediction").cast("double").alias("prediction"))
        common.write(scored, out_dir, "scored_documents")
    return spark.createDataFrame(rows, "num_features int, reg_param double, mean_auc double, chosen boolean")


def _topics(spark: SparkSession, tables_dir: str, seed: int) -> DataFrame:
    """Three topics by five rounds of expectation-maximisation, document
    prior 50/3 + 1, topic prior 1.1."""
    return clustering.fit_topics(features.tokenize(_docs(spark, tables_dir)), k=3, rounds=5, seed=seed,
                                 doc_prior=50.0 / 3.0 + 1.0, topic_prior=1.1)


def lda_topics_report(spark: SparkSession, tables_dir: str, seed: int = 3,
                      out_dir: str | None = None) -> DataFrame:
    """Each topic's weight for every term of the documents."""
    table = clustering.topic_term_table(_topics(spark, tables_dir, seed))
    common.write(table, out_dir, "topic_terms")
    return table


def document_topics(spark: SparkSession, tables_dir: str, seed: int = 3) -> DataFrame:
    """Each document's mix of the topics of ``lda_topics_report`` and its
    leading topic, for grouping documents by subject."""
    return clustering.document_mixes(_topics(spark, tables_dir, seed))


# Reference SQL (DuckDB) for the text jobs SQL can state.
TOKENIZE_DOCS_SQL = r"""
SELECT doc_id,
       CASE WHEN text = '' THEN ['']
            WHEN body = '' THEN CAST([] AS VARCHAR[])
            ELSE string_split_regex(body, '[ \t\n\x0B\f\r]') END AS tokens
FROM (SELECT doc_id, text, regexp_replace(lower(text), '[ \t\n\x0B\f\r]+$', '') AS body
      FROM text_docs WHERE text IS NOT NULL)
"""

ASSIGN_DOC_IDS_SQL = """
SELECT doc_id, row_number() OVER (ORDER BY doc_id) - 1 AS seq FROM text_docs
"""
