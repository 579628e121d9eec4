"""Frequent itemsets and association rules."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def frequent_itemsets(baskets: DataFrame, min_support: float = 0.2,
                      num_partitions: int | None = None, items_col: str = "items") -> DataFrame:
    """``(items, freq)`` of itemsets in at least ceil(min_support * N)
    baskets, items sorted by code point (parallel FP-growth)."""
    fp = FPGrowth(itemsCol=items_col, minSupport=min_support, minConfidence=1.0)
    if num_partitions:
        fp = fp.setNumPartitions(num_partitions)
    model = fp.fit(baskets.select(items_col))
    return model.freqItemsets.select(F.sort_array("items").alias("items"),
                                     F.col("freq").cast("bigint").alias("freq"))


def rank_itemsets(itemsets: DataFrame) -> DataFrame:
    """Add ``rank`` = 1 + the number of itemsets with a strictly larger
    freq.  Ranks are computed on the table of distinct freq values, which
    is much smaller than the itemsets."""
    by_freq = itemsets.groupBy("freq").agg(F.count(F.lit(1)).alias("_n"))
    desc = Window.orderBy(F.col("freq").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_freq.select("freq", (F.coalesce(F.sum("_n").over(desc), F.lit(0)) + 1)
                           .cast("int").alias("rank"))
    return itemsets.join(ranks, "freq").select("items", "freq", "rank")


def rules_from_itemsets(itemsets: DataFrame, min_confidence: float = 0.8) -> DataFrame:
    """Single-consequent rules X => y with freq(X + y) / freq(X) at least
    ``min_confidence``, from any itemset table with sorted items.

    Each itemset of size s >= 2 yields s candidate rules; the antecedent is
    the itemset minus one item (still sorted) and is looked up by an
    equi-join on the array itself."""
    cands = (itemsets.filter(F.size("items") >= 2)
             .select("items", "freq", F.explode("items").alias("consequent"))
             .withColumn("antecedent", F.array_remove("items", F.col("consequent"))))
    lookup = itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("_fx"))
    return (cands.join(lookup, "antecedent")
            .withColumn("confidence", F.col("freq") / F.col("_fx"))
            .filter(F.col("confidence") >= F.lit(min_confidence))
            .select("antecedent", "consequent", "confidence", "freq"))


def suggest_items(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """``(basket_id, item, confidence, rules)``: items that a basket lacks and
    rules imply from those it holds, with the best confidence and the number
    of rules.

    A rule is looked up by the first item of its antecedent, so it meets each
    basket at most once; the rest of the antecedent is then checked in place."""
    rules = rules.withColumn("_first", F.element_at("antecedent", 1))
    held = baskets.select("basket_id", "items", F.explode("items").alias("_first"))
    complete = F.size(F.array_except("antecedent", "items")) == 0
    return (held.join(rules, "_first")
            .filter(complete & ~F.array_contains("items", F.col("consequent")))
            .groupBy("basket_id", F.col("consequent").alias("item"))
            .agg(F.max("confidence").alias("confidence"), F.count_distinct("antecedent").alias("rules")))
