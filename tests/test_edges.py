"""Empty inputs give defined results instead of errors."""

from mlweave.operators import clustering, evaluation, matrices, stats


def test_empty_inputs(spark):
    e = spark.createDataFrame([], "category int, s string, x double, y double")
    v = spark.createDataFrame([], "values array<double>, features array<double>, "
                                  "label double, prediction double")
    assert stats.chisq_uniform(e, "category").first().asDict() == \
        {"n": 0, "statistic": 0.0, "df": 0, "p_value": 1.0}
    r = stats.chisq_expected(e, "category", {1: 0.5, 2: 0.5}).first()
    assert r.n == 0 and r.statistic is None
    r = stats.chisq_independence(e, "s", "category").first()
    assert (r.n, r.df, r.p_value) == (0, 0, 1.0)
    assert stats.chisq_features(v).count() == 0
    assert stats.pearson_corr(e, "x", "y").first().r is None
    assert stats.kernel_density(e, "x", [0.0]).first().density is None
    assert stats.ks_test_normal(e, "x").first().n == 0
    assert all(r.corr is None for r in stats.correlation_matrix(v, "features", 2).collect())
    assert evaluation.multiclass_metrics(v, "prediction", "label").first().n == 0
    assert evaluation.regression_metrics(v, "prediction", "label").first().n == 0
    assert clustering.kmeans_cost(v, [[0, 0, 0], [1, 1, 1]]).first().cost == 0.0
    assert matrices.row_matrix_shape(v).first().n_rows == 0


def test_writers_never_replace(spark, tmp_path):
    import pytest
    from mlweave.sources.tables import write_new, write_once
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,), (3,)], "x int")
    path = str(tmp_path / "once")
    assert write_once(a, path)
    assert not write_once(b, path)
    assert [r.x for r in spark.read.parquet(path).collect()] == [1]
    fresh = str(tmp_path / "new")
    write_new(a, fresh)
    with pytest.raises(Exception):
        write_new(b, fresh)
    assert [r.x for r in spark.read.parquet(fresh).collect()] == [1]


def test_interrupted_write_is_not_doubled(spark, tmp_path):
    from mlweave.sources.tables import write_once
    rows = spark.createDataFrame([(1,), (2,)], "x int")
    path = tmp_path / "out" / "batch_id=3"
    rows.coalesce(1).write.parquet(str(path))
    (path / "_SUCCESS").unlink()  # as if the first attempt had stopped here
    assert write_once(rows, str(path))
    assert not write_once(rows, str(path))
    assert sorted(r.x for r in spark.read.parquet(str(tmp_path / "out")).collect()) == [1, 2]


def test_unknown_category_fails(spark):
    import pytest
    rows = spark.createDataFrame([(1,), (2,), (9,)], "category int")
    with pytest.raises(Exception, match="without an expected weight"):
        stats.chisq_expected(rows, "category", {1: 0.5, 2: 0.5}).collect()


def test_line_terminators_are_not_blanks(spark):
    from mlweave.sources import landed
    ends = ["", "\r", "\n", "\u0085", "\u2028"]
    rows = spark.createDataFrame([(i, "f", i, "1 2 3" + end) for i, end in enumerate(ends)],
                                 "line_id long, file_name string, line_no int, line string")
    parsed = landed.parse_vectors(rows, 3)
    assert [(r.line_id, r["values"]) for r in parsed.rows.collect()] == [(0, [1.0, 2.0, 3.0])]


def test_tokens_of_sigma_and_line_separators(spark):
    from mlweave.operators.features import tokenize_column
    rows = spark.createDataFrame([("ΟΔΟΣ a",), ("a \u2028",)], "text string")
    assert [r[0] for r in rows.select(tokenize_column(rows["text"])).collect()] == [["οδοσ", "a"], ["a", "\u2028"]]


def test_huge_sparse_vectors_are_rejected(spark):
    from mlweave.streaming.parsing import parse_vector_lines
    texts = ["(8,[99999999999],[1.0])", "(2000000000,[0],[1.0])", "(3,[1],[2.0])"]
    rows = parse_vector_lines(spark.createDataFrame([(t,) for t in texts], "line string"), 3).collect()
    assert [r.reason for r in rows] == ["malformed", "width", None]
    assert rows[2]["values"] == [0.0, 2.0, 0.0]


def test_block_of_a_huge_row_index(spark):
    cells = spark.createDataFrame([((1 << 60) - 1, 0, 1.0)], "i long, j long, value double")
    block = matrices.to_blocks(cells, 1024, 1024, 1 << 60, 1).first()
    assert (block.block_i, block.n_rows) == ((1 << 50) - 1, 1024)


def test_exact_sample_takes_the_ceiling_of_the_exact_share(spark):
    from mlweave.operators.sampling import sample_by_key_exact
    rows = spark.range(273_100).selectExpr("id", "'a' as stratum")
    assert sample_by_key_exact(rows, "stratum", "id", {"a": 0.07}, seed=1).count() == 19_117
