"""Clustering and topic models: k-means, its cost for given centres, and
latent Dirichlet allocation by expectation-maximisation."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mlweave.functions.draws import uniform
from mlweave.operators.models import with_vectors
from mlweave.sources.tables import LatestTable, stored


def squared_distance(values: Column, centre) -> Column:
    c = F.array(*[F.lit(float(v)) for v in centre])
    return F.aggregate(F.zip_with(values, c, lambda a, b: (a - b) * (a - b)),
                       F.lit(0.0), lambda acc, x: acc + x)


def nearest_centre(values: Column, centres) -> tuple[Column, Column]:
    """(index of the nearest centre, ties to the lower index; its squared
    distance) with the centres inlined as constants."""
    best_i, best_d = F.lit(0), squared_distance(values, centres[0])
    for k in range(1, len(centres)):
        d = squared_distance(values, centres[k])
        closer = d < best_d
        best_i = F.when(closer, F.lit(k)).otherwise(best_i)
        best_d = F.when(closer, d).otherwise(best_d)
    return best_i, best_d


def kmeans_cost(vectors: DataFrame, centres, values_col: str = "values") -> DataFrame:
    """``(points, cost, nearest_0)``: sum of squared distances to the nearest
    of the given centres, and how many points are nearest the first."""
    idx, dist = nearest_centre(F.col(values_col), centres)
    return vectors.agg(F.count(F.lit(1)).alias("points"),
                       F.coalesce(F.sum(dist), F.lit(0.0)).alias("cost"),
                       F.count(F.when(idx == 0, 1)).alias("nearest_0"))


def fit_kmeans(vectors: DataFrame, k: int = 2, max_iter: int = 20, tol: float = 1e-4,
               seed: int = 1, values_col: str = "values"):
    """Euclidean k-means with k-means|| seeding."""
    return KMeans(featuresCol="vec", k=k, maxIter=max_iter, tol=tol, seed=seed,
                  initMode="k-means||").fit(with_vectors(vectors, values_col))


def cluster_report(vectors: DataFrame, centres, values_col: str = "values") -> DataFrame:
    """``(cluster, center, points, cost)``: per-centre sizes by nearest
    assignment and the total cost, in one aggregation."""
    idx, dist = nearest_centre(F.col(values_col), centres)
    assigned = vectors.select(idx.alias("cluster"), dist.alias("d"))
    aggs = [F.sum("d").alias("cost")]
    aggs += [F.count(F.when(F.col("cluster") == k, 1)).alias(f"n{k}") for k in range(len(centres))]
    row = assigned.agg(*aggs)
    cells = F.array(*[F.struct(F.lit(k).alias("cluster"),
                               F.array(*[F.lit(float(v)) for v in c]).alias("center"),
                               F.col(f"n{k}").alias("points"))
                      for k, c in enumerate(centres)])
    return row.select(F.inline(cells), F.coalesce("cost", F.lit(0.0)).alias("cost"))


def _mass(k: int, shares: str = "share") -> Column:
    """Expected tokens per topic, summed over a group of (n, share) cells."""
    return F.array(*[F.sum(F.col("n") * F.col(shares)[t]) for t in range(k)])


def fit_topics(tokens: DataFrame, k: int = 3, rounds: int = 5, seed: int = 1,
               doc_prior: float | None = None, topic_prior: float = 1.1,
               id_col: str = "doc_id", tokens_col: str = "tokens") -> DataFrame:
    """Latent Dirichlet allocation by expectation-maximisation.

    Returns one row per document and distinct non-empty token: ``id_col``,
    ``term``, ``n`` (occurrences) and ``share``, the expected share of them
    that each topic holds.  The shares follow from how much of each document
    and of each term the topics hold, so only those sums are kept: a round is
    one aggregate over the counts, by document and by term at once, and
    replaces the sums of the round before.  The vocabulary stays a distributed
    table; only one total per topic reaches the caller.  Each term starts with
    shares drawn from its hash, so a fit depends on the seed and the texts alone.
    """
    doc_prior = 50.0 / k + 1.0 if doc_prior is None else doc_prior
    draws = F.array(*[-F.log(F.lit(1.0) - uniform(seed, F.col("term"), stream=t)) + 1e-9 for t in range(k)])
    counts = stored(tokens.select(id_col, F.explode(tokens_col).alias("term")).filter(F.col("term") != "")
                    .groupBy(id_col, "term").agg(F.count(F.lit(1)).cast("double").alias("n")))

    def shared_out(weighed: DataFrame, weights: Column) -> DataFrame:
        weighed = weighed.select(id_col, "term", "n", weights.alias("_w"))
        total = sum((F.col("_w")[t] for t in range(1, k)), F.col("_w")[0])
        return weighed.select(id_col, "term", "n", F.array(*[F.col("_w")[t] / total for t in range(k)]).alias("share"))

    cells = shared_out(counts, draws)
    latest, size = LatestTable(), 0
    for _ in range(rounds):
        sums = latest.store(cells.groupingSets([[id_col], ["term"], []], id_col, "term")
                            .agg(_mass(k).alias("_mass"), F.grouping_id().alias("_by")))
        totals = sums.filter("_by = 3").first()
        if totals is None or totals["_mass"][0] is None:
            break
        size = size or sums.filter("_by = 2").count()
        # the totals stay in this small table, so that all rounds run the same compiled code
        per_term = sums.filter("_by = 2").select("term", F.array(*[
            (F.col("_mass")[t] + (topic_prior - 1.0)) / (totals["_mass"][t] + size * (topic_prior - 1.0)) for t in range(k)]).alias("_term"))
        per_doc = sums.filter("_by = 1").select(id_col, F.col("_mass").alias("_doc"))
        weights = F.array(*[F.col("_term")[t] * (F.col("_doc")[t] + (doc_prior - 1.0)) for t in range(k)])
        cells = shared_out(counts.join(per_doc, id_col).join(per_term, "term"), weights)
    return latest.store(cells)


def topic_term_table(cells: DataFrame, k: int = 3) -> DataFrame:
    """``(topic, term, weight)``: the expected occurrences of every term that
    each topic holds, from the cells of :func:`fit_topics`."""
    return (cells.groupBy("term").agg(_mass(k).alias("_mass"))
            .select(F.posexplode("_mass").alias("topic", "weight"), "term").select("topic", "term", "weight"))


def document_mixes(cells: DataFrame, k: int = 3, id_col: str = "doc_id") -> DataFrame:
    """``(id, tokens, mix, topic)``: each document's topic shares and the
    largest of them, ties to the lower topic."""
    per_doc = cells.groupBy(id_col).agg(F.sum("n").alias("_n"), _mass(k).alias("_mass"))
    mixed = per_doc.select(id_col, F.col("_n").cast("bigint").alias("tokens"),
                           F.transform("_mass", lambda m: m / F.col("_n")).alias("mix"))
    return mixed.withColumn("topic", (F.array_position("mix", F.array_max("mix")) - 1).cast("int"))
