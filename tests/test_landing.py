"""Text files landed as numbered lines, and points written for training."""

import os

from pyspark.sql import functions as F

from mlweave.operators import clustering, stats
from mlweave.plans import common, loading, text
from mlweave.sources.landed import parse_vectors
from mlweave.streaming.parsing import parse_training_lines, parse_vector_lines

import pytest


def test_exported_lines_read_back_exactly(spark, data_dir, tmp_path):
    read = loading.export_points_roundtrip(spark, data_dir)
    assert read.filter("not same").isEmpty()
    assert read.drop("same").exceptAll(loading.load_svm_points(spark, data_dir)).isEmpty()
    lines = loading.seed_training_folders(spark, data_dir, str(tmp_path / "seed"))
    points = parse_training_lines(lines.filter("model = 'linear'"), 8, False).select("line_id", "label", "features")
    assert points.exceptAll(common.lpsa_points(spark, data_dir).rows).isEmpty()
    vectors = parse_vector_lines(lines.filter("model = 'kmeans'"), 3).select("line_id", "values")
    assert vectors.exceptAll(common.vectors(spark, data_dir).rows).isEmpty()
    assert spark.read.text(str(tmp_path / "seed/*/train")).count() == lines.count()


def test_document_mixes_add_up_to_the_topic_table(spark, data_dir):
    table = text.lda_topics_report(spark, data_dir).groupBy("topic").agg(F.sum("weight")).collect()
    mixes = text.document_topics(spark, data_dir).collect()
    assert all(abs(sum(r["mix"]) - 1) < 1e-9 and r["mix"][r["topic"]] == max(r["mix"]) for r in mixes)
    for topic, weight in table:
        assert sum(r["tokens"] * r["mix"][topic] for r in mixes) == pytest.approx(weight, rel=1e-6)


def test_topics_separate_two_subjects(spark):
    docs = [(i, (["sea", "ship", "wave"] if i % 2 else ["oven", "bread", "salt"]) * 30 + [""]) for i in range(40)]
    tokens = spark.createDataFrame(docs + [(99, [""]), (100, [])], "doc_id long, tokens array<string>")
    cells = clustering.fit_topics(tokens, k=2, rounds=20, seed=4, doc_prior=1.1)
    mixes = {r["doc_id"]: r["topic"] for r in clustering.document_mixes(cells, k=2).collect()}
    assert len(mixes) == 40 and len({(i % 2, t) for i, t in mixes.items()}) == 2
    assert clustering.fit_topics(tokens.limit(0), k=2).count() == 0


def test_frequencies_given_as_sums(spark):
    cells = spark.createDataFrame([(10.0, 1), (20.0, 1), (30.0, 2)], "used double, days int")
    row = stats.chisq_frequencies(cells, "used").first()
    assert (row["total"], row["statistic"], row["df"]) == (60.0, 10.0, 2)
    assert stats.chisq_frequencies(cells, "used", "days").first()["statistic"] == pytest.approx(25 / 15 + 25 / 15)
    assert tuple(stats.chisq_frequencies(cells.limit(1), "used").first())[1:] == (0.0, 0, 1.0)
    for bad in ("used > 99", "used = 10"):
        with pytest.raises(Exception, match="negative or all zero"):
            stats.chisq_frequencies(cells.filter(bad).withColumn("used", -F.col("used")), "used")
