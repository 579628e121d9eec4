"""Landed-line parsers on small hand-made lines, dirty ones included."""

from mlweave.sources import landed


def lines_df(spark, lines):
    rows = [(i, "f.txt", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")


def test_dense_points_accept_and_reject(spark):
    good = "1 " + " ".join(["0.5"] * 16)
    lines = [good, " 0.0\t" + " ".join(["1e-1"] * 16) + "  ", "", "   ",
             "1 " + " ".join(["0.5"] * 15), "1 " + " ".join(["0.5"] * 17),
             "-1 " + " ".join(["0.5"] * 16), "1 NaN " + " ".join(["0.5"] * 15),
             "1 1e309 " + " ".join(["0.5"] * 15), "1 1.2.3 " + " ".join(["0.5"] * 15),
             "1.0 --4 " + " ".join(["0.5"] * 15), "1 .5 " + " ".join(["+2"] * 15)]
    parsed = landed.parse_dense_points(lines_df(spark, lines), 16)
    rows = {r.line_id: r for r in parsed.rows.collect()}
    rejects = {r.line_id: r.reason for r in parsed.rejects.collect()}
    assert set(rows) == {0, 1, 11}
    assert rows[1].label == 0.0 and rows[1].features == [0.1] * 16
    assert rows[11].features[0] == 0.5 and rows[11].features[1] == 2.0
    assert set(rows) | set(rejects) == set(range(len(lines)))
    assert not set(rows) & set(rejects)
    assert rejects[2] == "blank" and rejects[3] == "blank"
    assert rejects[4] == "field_count" and rejects[6] == "bad_label"
    assert rejects[7] == rejects[8] == rejects[9] == rejects[10] == "bad_number"


def test_sparse_points_and_width(spark):
    lines = ["2 1:0.5 3:0.25 ", "0 1:1 2:2 3:3 4:4", "1", "1 0:1", "1 2:1 1:1",
             "1 1:1 1:2", "1 1:abc", "x 1:1", ""]
    parsed = landed.parse_sparse_points(lines_df(spark, lines))
    rows = parsed.rows
    assert {r.line_id for r in rows.collect()} == {0, 1, 2}
    width = landed.sparse_width(rows)
    assert width == 4
    dense = {r.line_id: r.features for r in landed.densify(rows, width).collect()}
    assert dense[0] == [0.5, 0.0, 0.25, 0.0]
    assert dense[2] == [0.0] * 4
    reasons = {r.line_id: r.reason for r in parsed.rejects.collect()}
    assert reasons == {3: "bad_index", 4: "index_order", 5: "index_order", 6: "bad_pair",
                       7: "bad_label", 8: "blank"}


def test_target_features(spark):
    lines = ["1.5,1 2 3 4 5 6 7 8", "NA,1 2 3 4 5 6 7 8", "1.5 1 2 3 4 5 6 7 8",
             " 2 ,1\t2  3 4 5 6 7 8 ", "1,1 2 3 4 5 6 7", "1,1 2 3 4 5 6 7 8,9"]
    parsed = landed.parse_target_features(lines_df(spark, lines), 8)
    rows = {r.line_id: r for r in parsed.rows.collect()}
    assert set(rows) == {0, 3}
    assert rows[3].label == 2.0 and rows[3].features == [float(k) for k in range(1, 9)]
    reasons = {r.line_id: r.reason for r in parsed.rejects.collect()}
    assert reasons[2] == "no_comma" and reasons[1] == "bad_label"


def test_baskets_keep_first_order_and_drop_blank(spark):
    df = spark.createDataFrame([(1, "  b a\tb  c "), (2, "   "), (3, ""), (4, "Z z")],
                               "basket_id bigint, line string")
    got = {r.basket_id: r.items for r in landed.parse_baskets(df).collect()}
    assert got == {1: ["b", "a", "c"], 4: ["Z", "z"]}


def test_rating_lines(spark):
    lines = ["1,2,5.0", " 3 , 4 , 1e0 ", "1,2", "a,2,3", "1,2,x", "", "9,8,7,6"]
    parsed = landed.parse_rating_lines(lines_df(spark, lines))
    rows = {r.line_id: (r.user_id, r.product_id, r.rating) for r in parsed.rows.collect()}
    assert rows == {0: (1, 2, 5.0), 1: (3, 4, 1.0)}
    reasons = {r.line_id: r.reason for r in parsed.rejects.collect()}
    assert reasons == {2: "field_count", 3: "bad_id", 4: "bad_number", 5: "blank", 6: "field_count"}


def test_union_points_keeps_duplicates(spark):
    from mlweave.operators.features import union_points
    a = spark.createDataFrame([([1.0],), ([2.0],)], "values array<double>")
    assert union_points(a, a).count() == 4
