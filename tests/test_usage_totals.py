"""Usage totals per user and product.  Tallies are made up."""

import pytest

from mlweave.operators import recommend
from mlweave.sources import feedback

SCHEMA = "usage_id long, user_id long, product_id long, count double"
TALLIES = [
    (1, 1, 10, 2.0), (1, 1, 10, 2.0), (1, 1, 10, 2.0), (2, 1, 10, 3.0),  # a tally loaded three times
    (3, 1, 11, 0.0), (4, 1, 11, -1.0), (5, 2, 10, 4.0),
    (6, 2, None, 9.0),  # no product
    (7, None, 10, 1.0), (8, None, 10, 1.0), (8, None, 10, 1.0),  # no user
    (None, 3, 10, 5.0), (None, 3, 10, 5.0), (9, 3, 10, 1.0),  # no id
    (10, 3, 12, None), (11, 3, 12, None), (12, 3, 13, None), (13, 3, 13, 6.0),  # no count
]
TOTALS = {(1, 10): (5.0, 2), (1, 11): (-1.0, 2), (2, 10): (4.0, 1), (None, 10): (2.0, 2),
          (3, 10): (6.0, 2), (3, 12): (None, 2), (3, 13): (6.0, 2)}


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


@pytest.mark.parametrize("easy_rows", [10_000, 2, 0])
def test_odd_tallies_with_and_without_heavy_users(spark, monkeypatch, easy_rows):
    monkeypatch.setattr(feedback, "EASY_ROWS", easy_rows)
    found = feedback.usage_pair_totals(spark.createDataFrame(TALLIES, SCHEMA).repartition(3)).collect()
    assert len(found) == len(TOTALS)
    assert {(r["user_id"], r["product_id"]): (r["total_count"], r["tallies"]) for r in found} == TOTALS


def test_no_tallies(spark):
    assert feedback.usage_pair_totals(spark.createDataFrame([], SCHEMA)).collect() == []


def test_tallies_are_shuffled_once(spark):
    assert shuffles(feedback.usage_pair_totals(spark.createDataFrame(TALLIES, SCHEMA))) == 1


def test_a_ranking_by_user_shuffles_nothing_more(spark):
    totals = feedback.usage_pair_totals(spark.createDataFrame(TALLIES, SCHEMA))
    ranked = recommend.top_by_user(totals, "total_count", "product_id", 2)
    assert shuffles(ranked) == 1
    assert {(r["user_id"], *r["ranked"]) for r in ranked.collect()} == {(1, 10, 11), (2, 10), (None, 10), (3, 10, 13)}


def test_a_heavy_user_is_spread(spark, monkeypatch):
    monkeypatch.setattr(feedback, "EASY_ROWS", 50)
    tallies = spark.range(1000).selectExpr("1000 - id as usage_id", "if(id < 200, 0, id) as user_id", "1L as product_id", "1D as count")
    totals = feedback.usage_pair_totals(tallies)
    assert "hashpartitioning(usage_id" in totals._jdf.queryExecution().executedPlan().toString()
    assert totals.count() == 801 and totals.filter("user_id = 0").first()["tallies"] == 200
