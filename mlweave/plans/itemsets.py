"""Basket mining jobs: frequent itemsets, their ranking and rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mlweave.operators import itemsets
from mlweave.plans import common
from mlweave.plans.loading import LOAD_BASKETS_SQL
from mlweave.sources.tables import stored

MIN_SUPPORT = 0.2
MIN_CONFIDENCE = 0.8


def _itemsets(spark, tables_dir) -> DataFrame:
    """Frequent itemsets, mined once: every use below reads them twice."""
    return stored(itemsets.frequent_itemsets(common.baskets(spark, tables_dir), MIN_SUPPORT))


def basket_mining_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ranked frequent itemsets; with ``out_dir`` also the rules."""
    found = _itemsets(spark, tables_dir)
    ranked = itemsets.rank_itemsets(found)
    if out_dir:
        common.write(ranked, out_dir, "itemsets")
        common.write(itemsets.rules_from_itemsets(found, MIN_CONFIDENCE), out_dir, "rules")
    return ranked


def association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules X => y of confidence at least 0.8 from the itemsets at support 0.2."""
    return itemsets.rules_from_itemsets(_itemsets(spark, tables_dir), MIN_CONFIDENCE)


def basket_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items to suggest to each basket: those that the association rules imply
    from what it holds and that it lacks."""
    return itemsets.suggest_items(common.baskets(spark, tables_dir), association_rules(spark, tables_dir))


# Reference SQL (DuckDB): frequent itemsets level by level (Apriori as a
# recursive query), their ranks, and the single-consequent rules.
_FREQUENT_ITEMSETS_CTES = f"""
WITH RECURSIVE b AS ({LOAD_BASKETS_SQL}),
need AS (SELECT CAST(ceil({MIN_SUPPORT} * count(*)) AS BIGINT) AS k FROM b),
singles AS (
  SELECT item, count(*) AS freq
  FROM (SELECT DISTINCT basket_id, unnest(items) AS item FROM b)
  GROUP BY item HAVING count(*) >= (SELECT k FROM need)),
fi(items, freq) AS (
  SELECT [item], freq FROM singles
  UNION ALL
  SELECT cand, count(*) FROM (
      SELECT list_append(fi.items, s.item) AS cand
      FROM fi JOIN singles s ON s.item > fi.items[-1]) c
    JOIN b ON list_has_all(b.items, c.cand)
  GROUP BY cand HAVING count(*) >= (SELECT k FROM need))
"""

BASKET_MINING_REPORT_SQL = _FREQUENT_ITEMSETS_CTES + """
SELECT items, CAST(freq AS BIGINT) AS freq,
       CAST(rank() OVER (ORDER BY freq DESC) AS INTEGER) AS rank
FROM fi
"""

ASSOCIATION_RULES_SQL = _FREQUENT_ITEMSETS_CTES + f""",
c AS (SELECT items, freq, unnest(items) AS consequent FROM fi WHERE len(items) >= 2),
r AS (SELECT list_filter(items, lambda x: x <> consequent) AS antecedent, consequent, freq FROM c)
SELECT r.antecedent, r.consequent, r.freq / f.freq AS confidence, CAST(r.freq AS BIGINT) AS freq
FROM r JOIN fi f ON f.items = r.antecedent
WHERE r.freq / f.freq >= {MIN_CONFIDENCE}
"""

BASKET_RECOMMENDATIONS_SQL = f"""
SELECT b.basket_id, r.consequent AS item, max(r.confidence) AS confidence,
       count(DISTINCT r.antecedent) AS rules
FROM ({LOAD_BASKETS_SQL}) b JOIN ({ASSOCIATION_RULES_SQL}) r
  ON list_has_all(b.items, r.antecedent) AND NOT list_contains(b.items, r.consequent)
GROUP BY b.basket_id, r.consequent
"""
