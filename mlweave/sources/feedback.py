"""Typed feedback tables reduced to their current state.

Both tables arrive with exact copies of some rows (a row id seen twice).
Reductions combine map-side before the shuffle or keep hot keys apart; a hot
user or product never sends its raw rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RATING_MIN = 1.0
RATING_MAX = 5.0

#: Tallies are counted in this many groups of users to find those too large for one task:
#: over EASY_ROWS rows and over EASY_SHARE of all.
GROUPS = 4096
EASY_ROWS = 10_000
EASY_SHARE = 0.001


def rating_reason(rating: str = "rating"):
    """Why a rating row cannot become a current rating (null when it can)."""
    r = F.col(rating)
    return (F.when(r.isNull(), F.lit("null_rating"))
            .when(F.isnan(r) | (r < RATING_MIN) | (r > RATING_MAX), F.lit("out_of_range")))


def current_ratings(ratings: DataFrame) -> DataFrame:
    """One current rating per (user_id, product_id): the valid row with the
    latest ``rated_at``, ties to the larger ``rating_id``.

    Copies share a rating_id and are identical, so taking the maximum of
    ``(rated_at, rating_id, rating)`` needs no separate de-duplication and
    gives the same answer in any order or split into any batches, which
    makes :func:`merge_current_ratings` an idempotent upsert.
    """
    latest = F.max(F.struct("rated_at", "rating_id", "rating")).alias("_cur")
    return (ratings.filter(rating_reason().isNull())
            .groupBy("user_id", "product_id").agg(latest)
            .select("user_id", "product_id", F.col("_cur.rating").alias("rating"),
                    F.col("_cur.rated_at").alias("rated_at"),
                    F.col("_cur.rating_id").alias("rating_id")))


def merge_current_ratings(current: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Upsert new landed rows into an existing current-ratings table."""
    cols = ["rating_id", "user_id", "product_id", "rating", "rated_at"]
    return current_ratings(current.select(*cols).unionByName(new_rows.select(*cols)))


def rating_rejects(ratings: DataFrame) -> DataFrame:
    """Invalid rating rows, one per rating_id, with the reason."""
    return (ratings.withColumn("reason", rating_reason())
            .filter(F.col("reason").isNotNull())
            .dropDuplicates(["rating_id"]))


def usage_pair_totals(usage: DataFrame) -> DataFrame:
    """Total count and number of distinct tallies per (user_id, product_id).

    Copies of a tally share its usage_id, user and product, and count once.
    One shuffle brings the tallies of a user together, so that what ranks or
    groups the totals by user has little or nothing left to shuffle.  Users
    with too many for one task, found by a first count, are spread by usage_id
    and take a second shuffle; which users these are changes the work, never
    the result.
    """
    tallies = (usage.filter(F.col("product_id").isNotNull())
               .select("usage_id", "user_id", "product_id", "count"))
    group = F.pmod(F.hash("user_id"), F.lit(GROUPS))
    sizes = {row["group"]: row["count"] for row in tallies.groupBy(group.alias("group")).count().collect()}
    most = max(EASY_ROWS, sum(sizes.values()) * EASY_SHARE)
    heavy = [number for number, size in sizes.items() if size > most]
    if not heavy:
        return _gathered_totals(tallies)
    return _gathered_totals(tallies.filter(~group.isin(heavy))).union(_spread_totals(tallies.filter(group.isin(heavy))))


def _gathered_totals(tallies: DataFrame) -> DataFrame:
    """Pair totals with one shuffle: sorted by usage_id, copies follow each other."""
    pair = Window.partitionBy("user_id", "product_id")
    by_id = pair.orderBy("usage_id")
    is_new = (F.col("_place") == 1) | ~F.col("usage_id").eqNullSafe(F.col("_previous"))
    return (tallies.repartition("user_id")
            .select("*", F.row_number().over(by_id).alias("_place"),
                    F.lag("usage_id").over(by_id).alias("_previous"))
            .select("user_id", "product_id", "_place",
                    F.sum(F.when(is_new, F.col("count"))).over(pair).alias("total_count"),
                    F.count(F.when(is_new, 1)).over(pair).alias("tallies"))
            .filter(F.col("_place") == 1).drop("_place"))


def _spread_totals(tallies: DataFrame) -> DataFrame:
    """Pair totals with two shuffles, each after a hash aggregate that combines
    map-side: no hot user, hot pair or much copied tally sends its raw rows to
    one task."""
    return (tallies.dropDuplicates(["usage_id"])
            .groupBy("user_id", "product_id")
            .agg(F.sum("count").alias("total_count"),
                 F.count(F.lit(1)).alias("tallies")))
