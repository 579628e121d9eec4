"""Mixing sources to target weights with a low-discrepancy schedule."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mlweave.llm.common import WORD, stored

#: Fraction of the golden ratio; its multiples fill the unit interval evenly.
GOLDEN = 0.6180339887498949
#: Slots whose multiple of GOLDEN is taken at once, to keep its digits.
STRIDE = 1 << 20
#: Cells of the unit interval that slots and sources are joined on.
CELLS = 1024
#: Groups that a source's documents are ordered in, so that none is one task's.
SHUFFLES = 4096


@dataclass(frozen=True)
class Mix:
    """`documents`: one row per distinct document (`doc_id`, `text_hash`,
    `source`, `copies` rows of `size` words each).  `sources`: `source`,
    `source_size`, `target`.  `pieces`: what the mix takes, in the order of
    `slot`: `doc_id`, `text_hash`, `source`, `epoch` (how often the source had
    been used up before), `first` (word of the document, from 0) and `words`."""

    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame


def set_targets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Share all words among sources (`source`, `source_size`) by weight.

    Weights go round the sources in code-point order, null last.  No target
    exceeds `most` times its source's size; the excess is shared again by
    weight until none does: sources with the lowest ratio of cap to weight
    fill first, and the rest meet at one common level.
    """
    place = Window.orderBy(F.asc_nulls_last("source"))
    cycle = F.array(*map(F.lit, weights))
    everything = Window.partitionBy()
    by_ratio = Window.orderBy("ratio", "number")
    level = (F.col("total") - F.col("cap_before")) / F.col("weight_left")
    return (sizes.withColumn("number", F.row_number().over(place) - 1)
            .withColumn("weight", cycle[F.col("number") % len(weights)].cast("double"))
            .withColumn("cap", most * F.col("source_size"))
            .withColumn("ratio", F.col("cap") / F.col("weight"))
            .withColumn("total", F.sum("source_size").over(everything))
            .withColumn("cap_before", F.sum("cap").over(by_ratio) - F.col("cap"))
            .withColumn("weight_left", F.sum("weight").over(everything) - F.sum("weight").over(by_ratio) + F.col("weight"))
            .withColumn("level", F.min(F.when(level <= F.col("ratio"), F.struct("ratio", level.alias("at")))).over(everything)["at"])
            .withColumn("target", F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")))
            .withColumn("quota", F.round("target").cast("long"))
            .withColumn("high", F.sum("target").over(place) / F.greatest("total", F.lit(1)))
            .withColumn("low", F.col("high") - F.col("target") / F.greatest("total", F.lit(1)))
            .select("source", "number", "source_size", "target", "quota", "low", "high"))


def schedule(sources: DataFrame, total: int, block: int) -> DataFrame:
    """Which source each `slot` of `block` words takes, and the slot's `rank`
    among the source's slots.

    Slot n draws from the source whose share of the unit interval holds the
    n-th multiple of the golden ratio, so every stretch of the mix is close to
    the target weights.  The few slots that the sequence still owes a source at
    the end follow there.
    """
    spark = sources.sparkSession
    far = F.pmod(F.floor(F.col("id") / STRIDE) * ((STRIDE * GOLDEN) % 1), F.lit(1.0))
    point = F.pmod(far + F.col("id") % STRIDE * GOLDEN, F.lit(1.0))
    slots = spark.range(-(-total // block)).select(F.col("id").alias("slot"), point.alias("point"))
    slots = slots.withColumn("cell", F.floor(F.col("point") * CELLS))
    shares = sources.where("quota > 0").withColumn(
        "cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))))
    drawn = (slots.join(shares, "cell").where("point >= low and point < high")
             .select("slot", "number", F.floor(F.col("slot") / (1 << 16)).alias("chunk")))
    before = Window.partitionBy("number").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (drawn.groupBy("number", "chunk").agg(F.count("*").alias("n"))
              .withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))))
    within = Window.partitionBy("number", "chunk").orderBy("slot")
    ranked = (drawn.withColumn("rank", F.row_number().over(within) - 1).join(chunks, ["number", "chunk"])
              .select("slot", "number", (F.col("rank") + F.col("before")).alias("rank")))
    needed = F.ceil(F.col("quota") / block)
    given = chunks.groupBy("number").agg(F.sum("n").alias("given"))
    owed = (sources.where("quota > 0").join(given, "number", "left").withColumn("given", F.coalesce("given", F.lit(0)))
            .where(needed > F.col("given"))
            .select(F.lit(-(-total // block)).cast("long").alias("slot"), "number",
                    F.explode(F.sequence("given", needed - 1)).alias("rank")))
    return ranked.union(owed)


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3, block: int = 256) -> Mix:
    """Mix all documents so that sources come near their target weights.

    Each source's documents, in hash order, form one stream that repeats when
    it is used up.  The schedule deals blocks of `block` words out of these
    streams; the last block of a source ends at its target, so no document is
    taken more than `most` times.  Reruns agree.  Rows that repeat in full
    count as one document of all their words; documents without words are
    never taken; null sources form a source.
    """
    text = F.coalesce("text", F.lit(""))
    documents = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "source",
                                   F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"))
                       .groupBy("doc_id", "text_hash", "source", "size").agg(F.count("*").alias("copies")))
    sizes = documents.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("source_size"))
    sources = stored(set_targets(sizes, weights, most))
    total = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]

    placed = (documents.where("size > 0").withColumn("words", F.col("size") * F.col("copies"))
              .join(sources, documents["source"].eqNullSafe(sources["source"]))
              .select("doc_id", "text_hash", documents["source"], "number", "source_size", "words",
                      F.xxhash64("text_hash", "doc_id").alias("draw")))
    placed = placed.withColumn("part", F.pmod("draw", F.lit(SHUFFLES)))
    earlier = Window.partitionBy("number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy("number", "part").agg(F.sum("words").alias("n"))
             .select("number", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    inside = Window.partitionBy("number", "part").orderBy("draw", "doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, 0)
    placed = (placed.withColumn("end", F.sum("words").over(inside)).join(parts, ["number", "part"])
              .withColumn("end", F.col("end") + F.col("before")).withColumn("start", F.col("end") - F.col("words"))
              .withColumn("cell", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((F.col("end") - 1) / block)))))

    low, high = F.col("rank") * block, F.least((F.col("rank") + 1) * block, F.col("quota"))
    turn = F.col("epoch") * F.col("source_size")
    taken = (schedule(sources, total, block).join(sources.select("number", "source_size", "quota"), "number")
             .where(low < F.col("quota")).withColumn("low", low).withColumn("high", high)
             .withColumn("epoch", F.explode(F.sequence(F.floor(F.col("low") / F.col("source_size")),
                                                       F.floor((F.col("high") - 1) / F.col("source_size")))))
             .select("number", "slot", "epoch", F.greatest(F.col("low") - turn, F.lit(0)).alias("low"),
                     F.least(F.col("high") - turn, "source_size").alias("high"))
             .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") / block), F.floor((F.col("high") - 1) / block)))))
    edge = F.col("cell") * block
    first = F.greatest("low", "start", edge)
    words = F.least("high", "end", edge + block) - first
    pieces = (placed.join(taken, ["number", "cell"]).where(words > 0)
              .select("slot", "doc_id", "text_hash", "source", "epoch", (first - F.col("start")).alias("first"), words.alias("words")))
    return Mix(documents, sources, pieces)


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3, block: int = 256) -> DataFrame:
    """`docs` as the mix takes them: whole documents, once for every time that
    their first word is taken, so a source misses its target by less than a
    document."""
    mix = mix_sources(docs, weights, most, block)
    times = (mix.pieces.where("first = 0").groupBy("doc_id", "text_hash", "source").agg(F.count("*").cast("int").alias("n"))
             .select(F.struct("doc_id", "text_hash", "source").alias("_key"), F.col("n").alias("_times")))
    keyed = docs.withColumn("_key", F.struct("doc_id", F.xxhash64("text").alias("text_hash"), "source"))
    repeated = keyed.join(stored(times), "_key").withColumn("_time", F.explode(F.sequence(F.lit(1), "_times")))
    return repeated.select(*docs.columns)
