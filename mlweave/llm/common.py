"""Helpers shared by the corpus operators: words, parts of batches and
connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mlweave.sources.tables import stored

WORD = r"[^\x20\x09-\x0D]+"


def components(edges: DataFrame) -> DataFrame:
    """Connected components of undirected `edges` (a long, b long).

    Returns one row per linked id: `id`, `root` (the smallest id reachable).
    Alternates two star contractions until nothing changes, so that long
    chains shorten exponentially; every step is a minimum per id and a join,
    and never gathers a component in one place.
    """
    edges = stored(edges.where("a <> b").distinct())
    before = None
    while True:
        both = edges.select("a", "b").union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        # larger neighbours of each id move to its smallest neighbour
        edges = both.where("b > a").join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = edges.distinct()
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        # each id and its smaller neighbours meet at the smallest of them
        moved = down.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(moved.union(least.select("a", F.col("m").alias("b"))).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).union(
        roots.select("b", "b"))


def text_parts(batches: Iterator[pa.RecordBatch], column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows whose texts have about `limit` bytes together, a longer
    text included, so that a task holds few texts at a time."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes) // limit
        cuts = np.flatnonzero(np.diff(part, prepend=-1))
        for start, end in zip(cuts, [*cuts[1:], len(sizes)]):
            yield batch.slice(start, end - start)
