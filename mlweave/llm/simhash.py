"""SimHash near-duplicates: fingerprints linked within a few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mlweave.llm.common import components, stored

SEED = 42
#: Shingles whose bits are summed at once; bounds the memory for long texts.
CHUNK = 1 << 16
#: Most fingerprints that one search takes, where distances can divide them.
PART = 1 << 16


def fingerprint_of(text: str | None, shingle: int) -> int:
    """64-bit SimHash: a bit is 1 if it is set in over half of the hashes of
    the text's word shingles, repeats included."""
    # bytes.lower() and bytes.split() know just A-Z and the six ASCII spaces
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    n = max(1, len(words) - shingle + 1)
    stops = ends[min(shingle, len(words)) - 1:] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts[:n].tolist(), stops.tolist())], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, CHUNK):
        ones += np.unpackbits(hashes[at:at + CHUNK].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprint(text: str | Column, shingle: int = 3) -> Column:
    """SimHash of a text column as a long.  Null and blank texts have 0."""
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle) for t in texts], dtype="int64")

    return hashed(text)


def _spread(prints: np.ndarray, reach: int) -> Iterator[tuple[int, int]]:
    """Links that join all of `prints` that chains of steps within `reach`
    bits connect.

    A vantage-point node: the prints are ordered by distance to one of them,
    and a print is compared only with the ring that the triangle inequality
    leaves, and only with prints that no chain has reached yet.  So a dense
    group costs about its size, and no more links leave than prints came.
    """
    ring = np.bitwise_count(prints ^ prints[0])
    order = np.argsort(ring, kind="stable")
    prints, ring = prints[order], ring[order]
    waiting = np.ones(len(prints), dtype=bool)
    edge = np.searchsorted(ring, np.arange(-reach, 65 + reach + 1))
    for start in range(len(prints)):
        if not waiting[start]:
            continue
        waiting[start] = False
        reached = [start]
        while reached:
            at = reached.pop()
            low, high = edge[int(ring[at])], edge[int(ring[at]) + 2 * reach + 1]
            near = low + np.flatnonzero(waiting[low:high] & (np.bitwise_count(prints[low:high] ^ prints[at]) <= reach))
            waiting[near] = False
            reached += near.tolist()
            for other in near:
                yield int(prints[at]), int(prints[other])


def _links(reach: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Batches of one partition, sorted by shard; a shard may span batches."""
        open_shard, parts = None, []

        def close() -> list[tuple[int, int]]:
            prints = np.concatenate(parts)
            if len(prints) == 2:  # most shards
                a, b = prints
                return [(int(a), int(b))] if int(a ^ b).bit_count() <= reach else []
            return list(_spread(prints, reach)) if len(prints) > 1 else []

        for batch in batches:
            links = []
            shard = batch["shard"].to_numpy()
            prints = batch["print"].to_numpy().view(np.uint64)
            cuts = np.flatnonzero(np.diff(shard)) + 1
            for a, b in zip(np.concatenate(([0], cuts)), np.concatenate((cuts, [len(shard)]))):
                if shard[a] != open_shard:
                    if parts:
                        links += close()
                    open_shard, parts = shard[a], []
                parts.append(prints[a:b])
            yield pd.DataFrame(np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])
        if parts:
            yield pd.DataFrame(np.array(close(), dtype=np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    return run


def divide_shards(shards: DataFrame, reach: int, most: int = PART) -> DataFrame:
    """`shards` (print, shard) with every shard of over `most` prints divided as
    a vantage-point tree.

    Each level orders a large shard by distance to one of its prints and cuts it
    where the larger side is smallest.  Prints less than `reach` bits inside the
    cut go to both sides, so two prints within `reach` bits always share a leaf.
    A shard stays whole if no cut takes a tenth off it; its prints then lie at
    nearly one distance, as those of a dense group do.
    """
    leaves = None
    while True:
        large = (shards.groupBy("shard").agg(F.count("*").alias("n"), F.min_by("print", F.xxhash64("print")).alias("vantage"))
                 .where(F.col("n") > most))
        ring = F.bit_count(F.col("print").bitwiseXOR(F.col("vantage")))
        inward = Window.partitionBy("shard").orderBy("ring")
        inside = F.sum("m").over(inward)
        outside = F.col("n") - F.coalesce(F.sum("m").over(inward.rangeBetween(Window.unboundedPreceding, -reach)), F.lit(0))
        cuts = stored(shards.join(large, "shard").groupBy("shard", "n", "vantage", ring.alias("ring")).agg(F.count("*").alias("m"))
                      .withColumn("larger", F.greatest(inside, outside))
                      .groupBy("shard", "n", "vantage").agg(F.min(F.struct("larger", "ring")).alias("cut"))
                      .where(F.col("cut.larger") <= 0.9 * F.col("n")).select("shard", "vantage", F.col("cut.ring").alias("cut")))
        whole = shards if cuts.isEmpty() else shards.join(cuts, "shard", "left_anti")
        leaves = whole if leaves is None else leaves.unionByName(whole)
        if whole is shards:
            return leaves
        sides = (F.when(ring > F.col("cut"), F.array(F.lit(1)))
                 .when(ring > F.col("cut") - reach, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0))))
        shards = stored(shards.join(cuts, "shard").select("print", "shard", F.explode(sides).alias("side"))
                        .select("print", F.xxhash64("shard", "side").alias("shard")))


def fingerprint_links(prints: DataFrame, reach: int = 3, most: int = PART) -> DataFrame:
    """Links (a, b) that connect all distinct values of `print` within `reach`
    bits of each other, directly or by a chain.

    Two values within `reach` bits agree on at least one of `reach` + 1 slices,
    so every value goes to one shard per slice.  Shards of over `most` values are
    divided further by Hamming distance, and each part is searched as a
    vantage-point node of its own.
    """
    cuts = [64 * k // (reach + 1) for k in range(reach + 2)]
    part = [F.shiftrightunsigned("print", a).bitwiseAND((1 << (b - a)) - 1 if b - a < 64 else -1)
            for a, b in zip(cuts, cuts[1:])]
    shards = F.array(*[F.shiftleft(p, 3).bitwiseOR(k) if reach < 8 else F.xxhash64(p, F.lit(k))
                       for k, p in enumerate(part)])
    return (divide_shards(prints.select("print", F.explode(shards).alias("shard")), reach, most)
            .repartition("shard").sortWithinPartitions("shard")
            .mapInPandas(_links(reach), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, reach: int = 3) -> DataFrame:
    """One row per document: `doc_id`, `text_hash`, `print` (its SimHash) and
    `group` (the same for all documents that links of at most `reach` differing
    bits connect), and `component_id`, the group's smallest doc_id.

    Equal fingerprints count as one in the search, so copies cost nothing.
    Null and blank texts have fingerprint 0 and link like any other; repeated
    rows stay; a null doc_id is never a group's smallest unless all are null.
    """
    rows = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint("text", shingle).alias("print")))
    prints = stored(rows.groupBy("print").agg(F.min("doc_id").alias("least")))
    roots = components(fingerprint_links(prints, reach)).withColumnRenamed("id", "print")
    grouped = prints.join(roots, "print", "left").withColumn("group", F.coalesce("root", "print")).drop("root")
    least = grouped.groupBy("group").agg(F.min("least").alias("component_id"))
    return rows.join(grouped.select("print", "group").join(least, "group"), "print")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, reach: int = 3) -> DataFrame:
    """`docs` with one document left of each near-duplicate group: the one with
    the smallest doc_id (of equal ones, the smallest text hash)."""
    groups = near_duplicate_groups(docs, shingle, reach)
    first = (groups.groupBy("group")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first"))
             .select(F.struct("first.doc_id", "first.text_hash").alias("_first")))
    first = stored(groups.select(F.struct("doc_id", "text_hash").alias("_key")).join(first, F.col("_key").eqNullSafe(F.col("_first")))
                   .groupBy("_first").agg((F.count("*") > 1).alias("_repeated")))
    keyed = docs.select(F.struct(*docs.columns).alias("_row"), F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("_key"))
    kept = keyed.join(first, F.col("_key").eqNullSafe(F.col("_first")))
    once = kept.where("not _repeated").select("_row.*")
    return once.union(kept.where("_repeated").dropDuplicates(["_key"]).select("_row.*"))
