"""Each job whose result SQL can state is compared, row for row, with a
DuckDB query over the same Parquet tables."""

import glob
import os

import duckdb
import pytest

from mlweave.plans import itemsets, loading, matrices, models, recommend, statistics, streams, text
from tests.helpers import as_bag

CASES = [
    ("load_svm_points", loading.load_svm_points, loading.LOAD_SVM_POINTS_SQL),
    ("load_lpsa_points", loading.load_lpsa_points, loading.LOAD_LPSA_POINTS_SQL),
    ("load_vectors", loading.load_vectors, loading.LOAD_VECTORS_SQL),
    ("load_libsvm_points", loading.load_libsvm_points, loading.LOAD_LIBSVM_POINTS_SQL),
    ("load_baskets", loading.load_baskets, loading.LOAD_BASKETS_SQL),
    ("landed_line_quarantine", loading.landed_line_quarantine, loading.LANDED_LINE_QUARANTINE_SQL),
    ("assemble_labeled_points", loading.assemble_labeled_points, loading.ASSEMBLE_LABELED_POINTS_SQL),
    ("current_ratings", statistics.current_ratings, statistics.CURRENT_RATINGS_SQL),
    ("usage_pair_totals", statistics.usage_pair_totals, statistics.USAGE_PAIR_TOTALS_SQL),
    ("ratings_quarantine", statistics.ratings_quarantine, statistics.RATINGS_QUARANTINE_SQL),
    ("column_summary", statistics.column_summary, statistics.COLUMN_SUMMARY_SQL),
    ("pearson_corr", statistics.pearson_corr, statistics.PEARSON_CORR_SQL),
    ("correlation_matrix", statistics.correlation_matrix, statistics.CORRELATION_MATRIX_SQL),
    ("kernel_density", statistics.kernel_density, statistics.KERNEL_DENSITY_SQL),
    ("row_matrix_shape", matrices.row_matrix_shape, matrices.ROW_MATRIX_SHAPE_SQL),
    ("indexed_row_matrix", matrices.indexed_row_matrix, matrices.INDEXED_ROW_MATRIX_SQL),
    ("coordinate_matrix_shape", matrices.coordinate_matrix_shape, matrices.COORDINATE_MATRIX_SHAPE_SQL),
    ("rows_to_blocks", matrices.rows_to_blocks, matrices.ROWS_TO_BLOCKS_SQL),
    ("entries_to_blocks", matrices.entries_to_blocks, matrices.ENTRIES_TO_BLOCKS_SQL),
    ("naive_bayes_model", models.naive_bayes_model, models.NAIVE_BAYES_MODEL_SQL),
    ("kmeans_cost", models.kmeans_cost, models.KMEANS_COST_SQL),
    ("roc_auc", models.roc_auc, models.ROC_AUC_SQL),
    ("multiclass_metrics", models.multiclass_metrics, models.MULTICLASS_METRICS_SQL),
    ("regression_metrics", models.regression_metrics, models.REGRESSION_METRICS_SQL),
    ("relevant_items", recommend.relevant_items, recommend.RELEVANT_ITEMS_SQL),
    ("ranking_metrics", recommend.ranking_metrics, recommend.RANKING_METRICS_SQL),
    ("tokenize_docs", text.tokenize_docs, text.TOKENIZE_DOCS_SQL),
    ("assign_doc_ids", text.assign_doc_ids, text.ASSIGN_DOC_IDS_SQL),
    ("basket_mining_report", itemsets.basket_mining_report, itemsets.BASKET_MINING_REPORT_SQL),
    ("association_rules", itemsets.association_rules, itemsets.ASSOCIATION_RULES_SQL),
    ("basket_recommendations", itemsets.basket_recommendations, itemsets.BASKET_RECOMMENDATIONS_SQL),
    ("stream_labeled_points", streams.stream_labeled_points, streams.STREAM_LABELED_POINTS_SQL),
    ("stream_vectors", streams.stream_vectors, streams.STREAM_VECTORS_SQL),
    ("stream_line_quarantine", streams.stream_line_quarantine, streams.STREAM_LINE_QUARANTINE_SQL),
    ("stream_batches", streams.stream_batches, streams.STREAM_BATCHES_SQL),
]


def duck(tables_dir):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, job, sql, which):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    got = job(spark, tables_dir)
    expected = duck(tables_dir).execute(sql)
    cols = [d[0] for d in expected.description]
    assert cols == got.columns
    assert as_bag(got.collect(), 8) == as_bag(expected.fetchall(), 8)
