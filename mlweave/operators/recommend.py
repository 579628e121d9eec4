"""Matrix factorisation recommenders over 64-bit user and product ids.

Spark's ALS needs 32-bit ids, so users and products are first mapped to
dense ints in id order (see ``ordering.dense_index``) and mapped back after
scoring.  Mapping tables are joined, not broadcast: they grow with the
number of users and products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mlweave.operators.ordering import dense_index
from mlweave.session import use_configured_checkpoint_dir
from mlweave.sources.tables import stored


@dataclass
class Factorisation:
    model: ALSModel
    users: DataFrame      # (user_id, user)
    products: DataFrame   # (product_id, item)


def index_pairs(pairs: DataFrame, user_col: str = "user_id",
                product_col: str = "product_id") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Add int ``user`` and ``item`` columns; return (indexed, users, products).
    The pairs are computed once, for both maps, the fit and the scoring."""
    pairs = stored(pairs)
    users = stored(dense_index(pairs, user_col, "user"))
    products = stored(dense_index(pairs, product_col, "item"))
    indexed = pairs.join(users, user_col).join(products, product_col)
    return indexed, users, products


def fit_als(pairs: DataFrame, rating_col: str, rank: int = 5, max_iter: int = 10,
            reg: float = 0.1, implicit: bool = False, alpha: float = 1.0, seed: int = 7,
            user_col: str = "user_id", product_col: str = "product_id") -> tuple[Factorisation, DataFrame]:
    """Fit explicit (or implicit-feedback) ALS; return the factorisation and
    the indexed training pairs."""
    use_configured_checkpoint_dir(pairs.sparkSession)
    indexed, users, products = index_pairs(pairs, user_col, product_col)
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, implicitPrefs=implicit,
              alpha=alpha, userCol="user", itemCol="item", ratingCol=rating_col,
              coldStartStrategy="drop", seed=seed, nonnegative=False,
              intermediateStorageLevel="MEMORY_AND_DISK",
              finalStorageLevel="MEMORY_AND_DISK")
    model = als.fit(indexed.select("user", "item", rating_col))
    return Factorisation(model, users, products), indexed


def score_pairs(fact: Factorisation, indexed: DataFrame) -> DataFrame:
    """Add ``prediction``: the dot product of the pair's factors."""
    return fact.model.transform(indexed)


#: Products that are searched in one pass over the users: what a pass broadcasts.
PRODUCTS_A_PASS = 1 << 20
#: Products of similar length that are scored or skipped together.
BLOCK = 1024


@dataclass(frozen=True)
class Catalogue:
    """Products by decreasing length of their factors."""

    items: np.ndarray
    factors: np.ndarray
    lengths: np.ndarray
    place: np.ndarray  # where a product stands, by its number; -1 if it does not

    @classmethod
    def of(cls, rows: pd.DataFrame) -> Catalogue:
        items, factors = rows["item"].to_numpy(np.int64), np.array(rows["features"].to_list(), dtype=float)
        lengths = np.linalg.norm(factors, axis=1)
        order = np.lexsort((items, -lengths))
        place = np.full(items.max() + 1, -1)
        place[items[order]] = np.arange(len(items))
        return cls(items[order], factors[order], lengths[order], place)


def _best(users: np.ndarray, seen: list[np.ndarray], catalogue: Catalogue, k: int) -> tuple[np.ndarray, ...]:
    """Row of `users`, product and score of the k best products of each user.

    A score is at most the product of both lengths, so a block is skipped for
    every user whose k-th score its first product cannot reach."""
    row, item, score = np.zeros(0, dtype=int), np.zeros(0, dtype=int), np.zeros(0)
    least, lengths = np.full(len(users), -np.inf), np.linalg.norm(users, axis=1) * (1 + 1e-9)
    hidden_row = np.repeat(np.arange(len(seen)), list(map(len, seen)))
    known = np.concatenate(seen).astype(int) if len(hidden_row) else np.zeros(0, dtype=int)
    hidden = np.where(known < len(catalogue.place), catalogue.place[np.minimum(known, len(catalogue.place) - 1)], -1)
    for start in range(0, len(catalogue.items), BLOCK):
        alive = np.flatnonzero(lengths * catalogue.lengths[start] >= least)
        if not len(alive):
            break
        scores = np.full((len(users), min(BLOCK, len(catalogue.items) - start)), -np.inf)
        scores[alive] = users[alive] @ catalogue.factors[start:start + BLOCK].T
        inside = (hidden >= start) & (hidden < start + BLOCK)
        scores[hidden_row[inside], hidden[inside] - start] = -np.inf
        r, c = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        row, item, score = np.append(row, r), np.append(item, catalogue.items[start + c]), np.append(score, scores[r, c])
        order = np.lexsort((item, -score, row))  # ties to the lower product
        row, item, score = row[order], item[order], score[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        least[row[rank == k - 1]] = score[rank == k - 1]
        row, item, score = row[rank < k], item[rank < k], score[rank < k]
    return row, item, score


def best_products(users: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """``(user, rank, item, score)``: each user's k products with the largest dot
    product of factors, ties to the lower ``item``.

    ``users`` holds ``user``, ``features`` and, if some products are not to be
    suggested, ``seen``, an array of their items; ``products`` holds ``item`` and
    ``features``.  Every pass over the users compares them with a bounded share of
    the products, and skips those too short to matter; the result is exact."""
    spark = users.sparkSession
    seen = ["seen"] if "seen" in users.columns else []
    passes = -(-products.count() // PRODUCTS_A_PASS)
    found = spark.createDataFrame([], "user int, item int, score double")
    for number in range(passes):
        share = products.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == number).select("item", "features").toPandas()
        if share.empty:
            continue
        sent = spark.sparkContext.broadcast(Catalogue.of(share))

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for at in range(0, len(batch), 256):
                    part = batch.iloc[at:at + 256]
                    hidden = [np.asarray(x) for x in part["seen"]] if seen else []
                    row, item, score = _best(np.array(part["features"].to_list(), dtype=float), hidden, sent.value, k)
                    yield pd.DataFrame({"user": part["user"].to_numpy()[row], "item": item, "score": score})

        found = found.union(users.select("user", "features", *seen).mapInPandas(search, found.schema))
    best = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("user", "rank", "item", "score"))


def recommend_top_k(fact: Factorisation, k: int = 10, seen: DataFrame | None = None) -> DataFrame:
    """``(user_id, rank, product_id, score)``: each user's k best products over
    every product the model knows.  With ``seen`` (``user``, ``seen``) only its
    users are served, with products that are new to them."""
    users = fact.model.userFactors.withColumnRenamed("id", "user")
    users = users.join(seen, "user") if seen is not None else users
    best = best_products(users, fact.model.itemFactors.withColumnRenamed("id", "item"), k)
    return (best.join(fact.users, "user").join(fact.products, "item")
            .select("user_id", "rank", "product_id", F.col("score").cast("float").alias("score")))


def centre_ratings(ratings: DataFrame, offset: float = 2.5, rating_col: str = "rating",
                   out_col: str = "centred") -> DataFrame:
    """Shift ratings so that a positive value means liked."""
    return ratings.withColumn(out_col, F.col(rating_col) - F.lit(offset))


def binarize_ratings(ratings: DataFrame, col: str = "centred", threshold: float = 0.0,
                     out_col: str = "liked") -> DataFrame:
    """1.0 where the value is strictly above the threshold, else 0.0."""
    return ratings.withColumn(out_col, (F.col(col) > F.lit(threshold)).cast("double"))


def rating_pairs(ratings: DataFrame, with_value: str | None = None) -> DataFrame:
    """The (user_id, product_id) key of each rating, optionally with its
    value; duplicates are kept."""
    cols = ["user_id", "product_id"] + ([with_value] if with_value else [])
    return ratings.select(*cols)


def clamp_unit(score) -> F.Column:
    """Clamp to [0, 1]; null and NaN give null."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s.isNull() | F.isnan(s), F.lit(None).cast("double")).otherwise(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), s.cast("double"))))


def relevant_items(current: DataFrame, threshold: float = 2.5) -> DataFrame:
    """``(user_id, liked)``: each user's products whose centred rating is
    positive, ascending; a user who likes nothing keeps an empty list."""
    liked = F.when(F.col("rating") - F.lit(threshold) > 0, F.col("product_id"))
    return current.groupBy("user_id").agg(F.sort_array(F.collect_set(liked)).alias("liked"))


def top_by_user(pairs: DataFrame, score_col: str, item_col: str, k: int,
                user_col: str = "user_id") -> DataFrame:
    """``(user, ranked)``: the k items with the largest score, ties to the
    smaller item.  The row_number filter is planned as a group limit that
    runs before the shuffle, so a heavy user ships at most k rows per map
    task."""
    w = Window.partitionBy(user_col).orderBy(F.col(score_col).desc(), F.col(item_col).asc())
    top = pairs.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k)
    return (top.groupBy(user_col)
            .agg(F.sort_array(F.collect_list(F.struct("_r", item_col))).alias("_l"))
            .select(user_col, F.col(f"_l.{item_col}").alias("ranked")))
