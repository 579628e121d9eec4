"""Recommendation jobs: usage totals and current ratings through matrix
factorisation to ranked lists and ranking metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlweave.operators import evaluation, recommend
from mlweave.plans import common
from mlweave.sources import feedback
from mlweave.sources.tables import read_table, stored

CENTRE = 2.5
#: What backtests learn from lies before this day.
CUT = "2026-05-01"


def _explicit(spark, tables_dir, seed):
    current = recommend.centre_ratings(common.current_ratings(spark, tables_dir), CENTRE)
    fact, indexed = recommend.fit_als(current, "centred", rank=5, max_iter=10, reg=0.1, seed=seed)
    return current, fact, indexed


def relevant_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rated user's liked products (centred rating above 0), possibly none."""
    return recommend.relevant_items(common.current_ratings(spark, tables_dir), CENTRE)


def ranking_metrics(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each user's k most-used products ranked against the products they
    rated above 2.5."""
    totals = common.usage_totals(spark, tables_dir)
    ranked = recommend.top_by_user(totals, "total_count", "product_id", k)
    liked = recommend.relevant_items(common.current_ratings(spark, tables_dir), CENTRE)
    pairs = ranked.join(liked, "user_id")
    return evaluation.ranking_metrics(pairs, "ranked", "liked", k)


def als_explicit_fit(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    """Fitted score of every current (user, product) rating."""
    _, fact, indexed = _explicit(spark, tables_dir, seed)
    scored = recommend.score_pairs(fact, indexed)
    return scored.select("user_id", "product_id", "centred",
                         F.col("prediction").cast("float").alias("prediction"))


def recommend_top_k(spark: SparkSession, tables_dir: str, k: int = 10, seed: int = 7,
                    out_dir: str | None = None) -> DataFrame:
    """Every rated user's k best products with clamped scores."""
    _, fact, _ = _explicit(spark, tables_dir, seed)
    recs = recommend.recommend_top_k(fact, k).select(
        "user_id", "rank", "product_id", F.col("score").cast("float").alias("score"),
        recommend.clamp_unit("score").alias("clamped"))
    common.write(recs, out_dir, "recommendations")
    return recs


def explicit_recommender_eval(spark: SparkSession, tables_dir: str, k: int = 10, seed: int = 7,
                              out_dir: str | None = None) -> DataFrame:
    """Precision at k, NDCG at k and MAP of the recommendation lists against
    each user's liked products."""
    current, fact, _ = _explicit(spark, tables_dir, seed)
    recs = recommend.recommend_top_k(fact, k)
    common.write(recs, out_dir, "recommendations")
    lists = (recs.groupBy("user_id")
             .agg(F.sort_array(F.collect_list(F.struct("rank", "product_id"))).alias("_l"))
             .select("user_id", F.col("_l.product_id").alias("ranked")))
    liked = recommend.relevant_items(current, CENTRE)
    return evaluation.ranking_metrics(lists.join(liked, "user_id"), "ranked", "liked", k)


def implicit_recommender_report(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    """Each observed pair's usage total next to its predicted preference."""
    totals = common.usage_totals(spark, tables_dir)
    fact, indexed = recommend.fit_als(totals, "total_count", rank=5, max_iter=10, reg=0.01,
                                      implicit=True, alpha=0.01, seed=seed)
    scored = recommend.score_pairs(fact, indexed)
    return scored.select("user_id", "product_id", "total_count",
                         F.col("prediction").cast("float").alias("prediction"))


def rating_backtest(spark: SparkSession, tables_dir: str, seed: int = 7, out_dir: str | None = None) -> DataFrame:
    """Predict every rating from the cut on with a factorisation of earlier ones.

    One row per later rating: ``centred``, ``liked``, ``baseline`` (the product's mean
    earlier rating), ``known`` (user and product have earlier ratings) and
    ``prediction``, null for unknown pairs.  With ``out_dir`` a report compares
    prediction and baseline over the known pairs."""
    current = stored(recommend.centre_ratings(common.current_ratings(spark, tables_dir), CENTRE))
    is_earlier = F.col("rated_at") < F.lit(CUT).cast("timestamp_ntz")
    earlier = current.filter(is_earlier)
    fact, _ = recommend.fit_als(recommend.rating_pairs(earlier, "centred"), "centred", rank=5, max_iter=10, reg=0.1, seed=seed)
    later = (recommend.binarize_ratings(current.filter(~is_earlier))
             .join(earlier.groupBy("product_id").agg(F.avg("centred").alias("baseline")), "product_id", "left")
             .join(fact.users, "user_id", "left").join(fact.products, "product_id", "left")
             .withColumn("known", F.col("user").isNotNull() & F.col("item").isNotNull()))
    columns = ["user_id", "product_id", "centred", "liked", "baseline", "known"]
    known = stored(recommend.score_pairs(fact, later.filter("known")).select(*columns, F.col("prediction").cast("float").alias("prediction")))
    if out_dir:
        rows = []
        for name in ("prediction", "baseline"):
            errors = evaluation.regression_metrics(known, name, "centred").first()
            rows.append((name, errors["n"], errors["rmse"], evaluation.area_under_roc(known, name, "liked")))
        common.write(spark.createDataFrame(rows, "model string, pairs long, rmse double, auc double"), out_dir, "rating_backtest_report")
    return known.union(later.filter("not known").select(*columns, F.lit(None).cast("float").alias("prediction")))


def next_products_backtest(spark: SparkSession, tables_dir: str, k: int = 10, seed: int = 7,
                           out_dir: str | None = None) -> DataFrame:
    """Which products users take up from the cut on, foretold from earlier usage.

    Only products that a user has not used before are suggested.  One row per
    model and user with a new product: the first k suggestions, the number of new
    products, how many were suggested, and their average precision.  Model
    ``implicit`` ranks by the factorisation of earlier usage, ``popular`` by the
    number of earlier users.  With ``out_dir`` a report gives each model's means."""
    usage = read_table(spark, tables_dir, "usage")
    is_earlier = F.col("day") < F.lit(CUT).cast("timestamp_ntz")
    fact, earlier = recommend.fit_als(feedback.usage_pair_totals(usage.filter(is_earlier)), "total_count", rank=5, max_iter=10,
                                      reg=0.01, implicit=True, alpha=0.01, seed=seed)
    earlier = stored(earlier.select("user", "item"))
    later = feedback.usage_pair_totals(usage.filter(~is_earlier)).filter("total_count > 0")
    new = (later.join(fact.users, "user_id").join(fact.products, "product_id")
           .join(earlier, ["user", "item"], "left_anti").groupBy("user", "user_id").agg(F.collect_set("product_id").alias("new")))
    new = stored(new)
    seen = stored(earlier.join(new.select("user"), "user", "left_semi").groupBy("user").agg(F.collect_set("item").alias("seen")))
    # popularity as factors: every user's score of a product is its number of users
    one = F.array(F.lit(1.0)).alias("features")
    users = earlier.groupBy("item").agg(F.array(F.count(F.lit(1)).cast("double")).alias("features"))
    popular = (recommend.best_products(seen.select("user", one, "seen"), users, k).join(fact.users, "user").join(fact.products, "item")
               .select("user_id", "rank", "product_id", "score"))
    ranked = (recommend.recommend_top_k(fact, k, seen).withColumn("model", F.lit("implicit"))
              .union(popular.withColumn("model", F.lit("popular")))
              .groupBy("model", "user_id").agg(F.sort_array(F.collect_list(F.struct("rank", "product_id"))).alias("_l"))
              .select("model", "user_id", F.col("_l.product_id").alias("products")))
    models = new.select("user_id", "new", F.explode(F.array(F.lit("implicit"), F.lit("popular"))).alias("model"))
    lists = models.join(ranked, ["model", "user_id"], "left").withColumn("products", F.coalesce("products", F.array().cast("array<bigint>")))
    scored = stored(evaluation.ranking_scores(lists, "products", "new", k).select(
        "model", "user_id", "products", F.size("new").cast("long").alias("new_products"),
        F.size(F.array_intersect("products", "new")).alias("hits"), "ap", "precision"))
    common.write(scored.groupBy("model").agg(F.count(F.lit(1)).alias("users"), F.avg("precision").alias(f"precision_at_{k}"), F.avg("ap").alias("map")),
                 out_dir, "next_products_report")
    return scored.drop("precision")


# Reference SQL (DuckDB) for the ranking jobs.
_CURRENT_SQL = """
SELECT user_id, product_id, rating
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, product_id
                                   ORDER BY rated_at DESC, rating_id DESC) AS rn
      FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5)
WHERE rn = 1
"""

RELEVANT_ITEMS_SQL = f"""
SELECT user_id,
       coalesce(list(DISTINCT product_id ORDER BY product_id) FILTER (WHERE rating - 2.5 > 0),
                CAST([] AS BIGINT[])) AS liked
FROM ({_CURRENT_SQL}) GROUP BY user_id
"""

RANKING_METRICS_SQL = f"""
WITH liked AS ({RELEVANT_ITEMS_SQL}),
tot AS (SELECT user_id, product_id, sum("count") AS total_count
        FROM (SELECT DISTINCT usage_id, user_id, product_id, "count" FROM usage
              WHERE product_id IS NOT NULL)
        GROUP BY user_id, product_id),
top AS (SELECT * FROM (SELECT user_id, product_id,
                              row_number() OVER (PARTITION BY user_id
                                                 ORDER BY total_count DESC, product_id) AS r
                       FROM tot) WHERE r <= 10),
j AS (SELECT t.user_id, t.r, list_contains(l.liked, t.product_id) AS hit, len(l.liked) AS nrel
      FROM top t JOIN liked l USING (user_id)),
h AS (SELECT *, sum(CAST(hit AS INTEGER)) OVER (PARTITION BY user_id ORDER BY r) AS cum FROM j),
per AS (SELECT user_id, max(nrel) AS nrel, sum(CAST(hit AS INTEGER)) / 10.0 AS prec,
               sum(CASE WHEN hit THEN 1 / log2(r + 1) ELSE 0 END) AS dcg,
               sum(CASE WHEN hit THEN cum / r ELSE 0 END) AS ap_sum
        FROM h GROUP BY user_id)
SELECT avg(prec) AS precision_at_10,
       avg(CASE WHEN nrel > 0 THEN dcg / list_sum(list_transform(range(1, least(10, nrel) + 1),
                                                                lambda k: 1 / log2(k + 1)))
                ELSE 0.0 END) AS ndcg_at_10,
       avg(CASE WHEN nrel > 0 THEN ap_sum / nrel ELSE 0.0 END) AS map,
       count(*) AS users
FROM per
"""
