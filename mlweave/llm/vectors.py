"""Near-duplicate vectors: cosine links found within k-means cells."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mlweave.llm.common import components, stored

#: Most vectors of a cell that meet in one product.
BLOCK = 4096
#: Vectors that meet all centres at once.
ROWS = 1024


def unit_rows(vectors: pd.Series, width: int) -> np.ndarray:
    """Unit vectors in double precision, short ones padded with zeros."""
    rows = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        rows[i, :len(v)] = v
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares stay in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            yield batch.iloc[at:at + ROWS]


def merge_close(centres: np.ndarray, at_least: float) -> np.ndarray:
    """One centre for each set of centres with a cosine of `at_least` or more to
    the first of them, so that a large group of near copies is one cell."""
    free = np.ones(len(centres), dtype=bool)
    merged = []
    for i, centre in enumerate(centres):
        if free[i]:
            near = free & (centres @ centre >= at_least)
            near[i] = True
            free &= ~near
            total = centres[near].sum(axis=0)
            merged.append(total / max(np.linalg.norm(total), 1e-300))
    return np.array(merged)


def fit_cells(vectors: DataFrame, cells: int, width: int, per_cell: int = 40, steps: int = 4) -> np.ndarray:
    """Centres of spherical k-means, fitted on about `per_cell` vectors a cell.

    Starts from `cells` vectors in hash order; each step assigns the sample to
    its nearest centre and takes the direction of each cell's sum, which tasks
    add up before the shuffle.
    """
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30))
    share = min(1.0, cells * per_cell / max(1, vectors.count()))
    sample = vectors.where(draw <= share * (1 << 30)).select("id", "vector")
    start = sample.orderBy(draw, "id").limit(cells).toPandas()
    centres = unit_rows(start["vector"], width)

    for _ in range(steps):
        def nearest(batches: Iterator[pd.DataFrame], centres: np.ndarray = centres) -> Iterator[pd.DataFrame]:
            for part in _parts(batches):
                rows = unit_rows(part["vector"], width)
                cells, at = np.unique((rows @ centres.T).argmax(axis=1), return_inverse=True)
                sums = np.zeros((len(cells), width))
                np.add.at(sums, at, rows)
                yield pd.DataFrame({"cell": cells, "vector": list(sums)})

        def direction(group: pd.DataFrame) -> pd.DataFrame:
            total = np.stack(group["vector"]).sum(axis=0)
            return pd.DataFrame({"cell": group["cell"].iloc[:1], "vector": [total / max(np.linalg.norm(total), 1e-300)]})

        schema = "cell long, vector array<double>"
        moved = sample.mapInPandas(nearest, schema).groupBy("cell").applyInPandas(direction, schema).toPandas()
        centres = centres.copy()
        centres[moved["cell"].to_numpy()] = np.stack(moved["vector"])
    return centres


def cells_in_reach(score: np.ndarray, centres: np.ndarray, at_least: float) -> np.ndarray:
    """Which cells hold vectors that may link with each row of `score`, the
    cosines with all centres.

    A vector of another cell lies beyond the plane halfway between the two
    centres; the row is in reach of it if its angle to that plane is at most
    the linking angle.
    """
    nearest, of_row = np.unique(score.argmax(axis=1), return_inverse=True)
    own, squares = centres[nearest], (centres ** 2).sum(axis=1)
    apart = np.sqrt(np.maximum(0.0, squares[nearest][:, None] + squares - 2 * own @ centres.T))
    reach = sqrt(1 - max(0.0, at_least) ** 2)
    return score.max(axis=1, keepdims=True) - score <= reach * apart[of_row] + 1e-7


def _compare(at_least: float, width: int):
    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        """Links between two blocks of a cell (or within one): for each vector
        the number of vectors linked, and a star of edges per linked set."""
        cell, i, j = key
        left = group[group["block"] == i]
        right = group[group["block"] == j]
        a, b = unit_rows(left["vector"], width), unit_rows(right["vector"], width)
        linked = a @ b.T >= at_least
        # a pair that shares several cells counts in the first of them only
        lower = sorted({c for cells in group["cells"] for c in cells if c < cell})
        if lower:
            column = {c: k for k, c in enumerate(lower)}
            def marks(rows: pd.Series) -> np.ndarray:
                out = np.zeros((len(rows), len(lower)), dtype=np.float32)
                for r, cells in enumerate(rows):
                    out[r, [column[c] for c in cells if c < cell]] = 1
                return out
            linked &= marks(left["cells"]) @ marks(right["cells"]).T == 0
        if i == j:
            np.fill_diagonal(linked, False)
        ids = np.concatenate([left["id"], right["id"]])
        links = np.concatenate([linked @ right["copies"].to_numpy(float), linked.T @ left["copies"].to_numpy(float)])
        if i == j:
            links[len(a):] = 0
            np.fill_diagonal(linked, True)
        near, far = np.arange(len(a)), len(a) + np.arange(len(b))
        while True:  # the smallest position that each linked set reaches
            next_far = np.minimum(far, np.where(linked, near[:, None], len(ids)).min(axis=0))
            next_near = np.minimum(near, np.where(linked, next_far, len(ids)).min(axis=1))
            if (next_far == far).all() and (next_near == near).all():
                break
            near, far = next_near, next_far
        root = ids[np.concatenate([near, far])]
        some = (links > 0) | (root != ids)
        return pd.DataFrame({"a": ids[some], "b": root[some], "links": links[some].astype(np.int64)})

    return run


def near_duplicate_vectors(table: DataFrame, id_column: str, vector_column: str,
                           at_least: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is `at_least` and give every row its group.

    Returns the id, `n_links` (other rows linked directly), `component_id`
    (smallest id reachable by links) and `kept` (one row per group: id equals
    component_id).

    Equal vectors count as one in the search.  Each distinct vector joins all
    of about sqrt(n) k-means cells that may hold a vector it links with, and
    cells are compared in blocks, so no task grows with a cell.  Where vectors
    have so little direction in common that this takes more comparisons than all
    pairs do, all form one cell; the work then grows with the square of n.  Vectors within half the linking angle
    of one centre all link with each other; where more than a block of them
    meet, this core is counted and not compared.  Links are exact and
    complete.  Vectors that are null,
    empty, zero or hold null or non-finite values link with nothing.  Vectors of
    different lengths compare as if padded with zeros.
    """
    usable = (F.col("vector").isNotNull() & F.exists("vector", lambda x: x != 0)
              & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    rows = table.select(F.col(id_column).alias("row_id"), F.col(vector_column).alias("vector"))
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    distinct = stored(rows.where("usable").groupBy("vector")
                      .agg(F.min("row_id").alias("least"), F.count("*").alias("copies"))
                      .withColumn("id", F.monotonically_increasing_id()))
    n, width = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    alone = rows.where("not usable").select(
        "row_id", F.lit(0).cast("long").alias("n_links"), F.col("row_id").alias("component_id"))
    if n:
        centres = merge_close(fit_cells(distinct, ceil(sqrt(n)), width), at_least)
        some = unit_rows(distinct.orderBy(F.xxhash64("id"), "id").limit(4 * ROWS).select("vector").toPandas()["vector"], width)
        joined = cells_in_reach(some @ centres.T, centres, at_least).mean(axis=0)
        divided = (joined ** 2).sum() < 1  # fewer comparisons than all pairs
        half_angle = sqrt((1 + at_least) / 2) + 1e-9

        kind = distinct.schema["vector"].dataType.simpleString()

        def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part in _parts(batches):
                score = unit_rows(part["vector"], width) @ centres.T
                cells = map(np.flatnonzero, cells_in_reach(score, centres, at_least)) if divided else [[0]] * len(part)
                yield part.assign(cells=list(cells),
                                  core=np.where(score.max(axis=1) >= half_angle, score.argmax(axis=1), -1))

        assigned = stored(distinct.select("id", "vector", "copies")
                          .mapInPandas(assign, f"id long, vector {kind}, copies long, cells array<long>, core long"))
        cores = (assigned.where("core >= 0").groupBy("core")
                 .agg(F.count("*").alias("n"), F.sum("copies").alias("all_copies"), F.min("id").alias("root"))
                 .where(F.col("n") > BLOCK).drop("n"))
        # at most one row per centre, and the centres are in every task anyway
        assigned = assigned.join(F.broadcast(cores), "core", "left")
        counted = assigned.where("root is not null").select(
            F.col("id").alias("a"), F.col("root").alias("b"), (F.col("all_copies") - F.col("copies")).alias("links"))
        member = (assigned.withColumn("core", F.when(F.col("root").isNull(), -1).otherwise(F.col("core")))
                  .select("id", "vector", "copies", "cells", "core", F.explode("cells").alias("cell")))
        # blocks of a cell: those of each core, and those of all other vectors (core -1)
        sizes = (member.groupBy("cell", "core").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
                 .groupBy("cell").agg(F.map_from_entries(F.collect_list(F.struct("core", "blocks"))).alias("sizes")))
        block = lambda core, number: F.shiftleft(F.col(core) + 1, 32) + number
        pairs = (member.join(sizes, "cell")
                 .withColumn("block", block("core", F.pmod(F.xxhash64("id"), F.col("sizes")[F.col("core")])))
                 .select("id", "vector", "copies", "cells", "cell", "core", "block", F.explode("sizes").alias("facing", "blocks"))
                 .where("core <> facing or core = -1")
                 .withColumn("number", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
                 .withColumn("other", block("facing", F.col("number")))
                 .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other"))
                 .select("id", "vector", "copies", "cells", "cell", "block", "i", "j"))
        # a set number of partitions: these groups are small in bytes but long in work
        tasks = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        found = stored(pairs.repartition(tasks, "cell", "i", "j").groupBy("cell", "i", "j")
                       .applyInPandas(_compare(at_least, width), "a long, b long, links long").union(counted))
        links = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
        roots = components(found.select("a", "b"))
        grouped = (distinct.join(links, "id", "left").join(roots, "id", "left")
                   .withColumn("root", F.coalesce("root", "id")))
        least = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
        grouped = grouped.join(least, "root").select(
            "vector", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
        alone = alone.union(rows.where("usable").join(grouped, "vector").select("row_id", "n_links", "component_id"))
    return alone.select(F.col("row_id").alias(id_column), "n_links", "component_id",
                        F.col("row_id").eqNullSafe(F.col("component_id")).alias("kept"))
