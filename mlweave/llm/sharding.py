"""Shards of bounded size by extendible hashing."""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mlweave.llm.common import stored

BITS = 63
#: Neighbouring rows that are numbered together.
PART = 10_000


def _split(cells: DataFrame, length: int, least: int, limit: int) -> DataFrame:
    """`cell` and the `depth` at which its bucket fits the limit; `length` + 1
    if it never does.

    `cells` (cell, bytes) are the finest buckets, of `length` bits.  A bucket
    splits on another bit only if it is too large, so a cell's depth is the
    number of too large buckets above it.
    """
    levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(least), F.lit(length)))).withColumn(
        "bucket", F.call_function("shiftright", F.col("cell"), F.lit(length) - F.col("depth")))
    large = levels.groupBy("depth", "bucket").agg(F.sum("bytes").alias("total")).where(F.col("total") > limit).drop("total")
    return (levels.join(large.withColumn("large", F.lit(1)), ["depth", "bucket"], "left")
            .groupBy("cell").agg((F.count("large") + least).cast("int").alias("depth")))


def shard_documents(docs: DataFrame, limit: int = 32 << 20) -> DataFrame:
    """`docs` with the `shard` of each row; no shard's texts exceed `limit`
    UTF-8 bytes.

    A directory over the first bits of a hash of document id and text starts
    with one bucket; only buckets over the limit split on another bit.  A text
    over the limit gets a shard of its own.  Rows that repeat in full share
    their hash; if they exceed the limit together, each shard takes as many as fit.
    Null texts have no bytes.  A column named `shard` is replaced.
    """
    key = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = stored(docs.select(key.alias("cell"), size.alias("bytes")).groupBy("cell")
                  .agg(F.sum("bytes").alias("bytes"), F.max("bytes").alias("largest")))
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    coarse = min(BITS - 1, max(1, ceil(log2(max(2, total / limit))) + 4))
    top = lambda cell: F.shiftright(cell, BITS - coarse)
    cells = rows.groupBy(top("cell").alias("cell")).agg(F.sum("bytes").alias("bytes"))
    directory = stored(_split(cells, coarse, 0, limit).withColumnsRenamed({"cell": "_top", "depth": "_depth"}))
    # texts that crowd one of the finest buckets: few, so each brings all its bits
    crowded = rows.withColumn("_top", top("cell")).join(directory.where(F.col("_depth") > coarse), "_top", "left_semi")
    fine = (_split(crowded.select("cell", "bytes"), BITS, coarse + 1, limit)
            .join(crowded.select("cell", "bytes", "largest"), "cell")
            .select(F.col("cell").alias("_cell"), F.col("depth").alias("_own"),
                    # rows that repeat until they exceed the limit: how many fit a shard
                    F.when((F.col("depth") > BITS) & (F.col("bytes") > F.col("largest")),
                           F.greatest(F.floor(limit / F.col("largest")), F.lit(1))).alias("_each")))
    kept = [c for c in docs.columns if c.lower() != "shard"]
    fine = stored(fine)
    placed = (docs.select(F.struct(*kept).alias("_row"), key.alias("_cell")).withColumn("_top", top("_cell"))
              .join(directory, "_top").join(fine, "_cell", "left"))
    depth = F.least(F.coalesce("_own", "_depth"), F.lit(BITS))
    bucket = F.call_function("shiftright", F.col("_cell"), F.lit(BITS) - depth)
    name = F.concat(F.lpad(depth.cast("string"), 2, "0"), F.lit("-"), F.lower(F.hex(bucket)))
    copies = F.coalesce(F.col("_each"), F.lit(0)) > 0
    shards = placed.where(~copies).select("_row.*", name.alias("shard"))
    if fine.where("_each > 0").isEmpty():
        return shards
    dealt = _numbered(placed.where(copies).select("_row", "_cell", "_each", name.alias("_name")))
    turn = F.floor(F.col("_number") / F.col("_each")).cast("string")
    return shards.union(dealt.select("_row.*", F.concat("_name", F.lit("-"), turn).alias("shard")))


def _numbered(rows: DataFrame) -> DataFrame:
    """`rows` with their `_number` within each `_cell`, from 0.

    Rows are written once, so that a task that runs again finds the same order.
    They are counted within parts of the table; earlier parts add their counts,
    so that no task gets all rows of a cell."""
    rows = stored(rows.withColumn("_at", F.monotonically_increasing_id()).withColumn("_part", F.floor(F.col("_at") / PART)))
    earlier = Window.partitionBy("_cell").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy("_cell", "_part").agg(F.count("*").alias("_n"))
              .select("_cell", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    within = Window.partitionBy("_cell", "_part").orderBy("_at")
    return (rows.withColumn("_place", F.row_number().over(within) - 1).join(before, ["_cell", "_part"])
            .withColumn("_number", F.col("_before") + F.col("_place")))
