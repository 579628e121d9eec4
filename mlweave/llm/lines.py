"""Line deduplication: equal lines, and lines one word apart."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType

from mlweave.llm.common import stored

#: Shortest line that may match another by one word: 4 of 5 words agree.
LEAST_WORDS = 5
STEP = 0x9E3779B97F4A7C15
#: Lines with more than this share of all lines are joined by broadcast; there are
#: fewer of them than its inverse.
COMMON = 1 / 1000


def _digest(words: list[str], tag: int) -> int:
    return xxhash.xxh64_intdigest(" ".join(words).encode("utf-8", "replace"), tag & 0xFFFFFFFF) - (1 << 63)


def halves(words: list[str]) -> list[int]:
    """Keys of which two lines share at least one if they are one word apart:
    such lines agree in the first or in the second half of the shorter one."""
    keys = []
    for n in range(max(LEAST_WORDS, len(words) - 1), len(words) + 1):
        half = n // 2
        keys += [_digest(words[:half], 2 * n), _digest(words[half - n:], 2 * n + 1)]
    return keys


def _name(words: list[str]) -> bytes:
    """Digest that stands for a line."""
    return xxhash.xxh3_128_digest(" ".join(words).encode("utf-8", "replace"))


@F.pandas_udf(BinaryType())
def _name_of(texts: pd.Series) -> pd.Series:
    return pd.Series([_name(text.split()) for text in texts], dtype=object)


def _read_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["doc_id", "line_no", "line", "halves"]
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"].array, batch["text"]):
            for number, line in enumerate((text or "").split("\n")):
                if words := line.split():
                    rows.append((doc_id, number, _name(words), halves(words)))
                if len(rows) == 20_000:
                    yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})
                    rows = []
        yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})


def variants(words: list[str]) -> tuple[np.ndarray, int]:
    """Hash of the line without its i-th word, for every i, and of the whole
    line; equal word sequences have equal hashes.  Takes linear time."""
    n = len(words)
    word = np.array([xxhash.xxh64_intdigest(w.encode("utf-8", "replace")) for w in words], dtype=np.uint64)
    power = np.cumprod(np.concatenate(([1], np.full(n, STEP, dtype=np.uint64))).astype(np.uint64))
    before = np.concatenate((np.zeros(1, np.uint64), np.cumsum(word * power[:n])))
    after = np.concatenate((np.cumsum((word[1:] * power[:n - 1])[::-1])[::-1], np.zeros(1, np.uint64)))
    return (before[:n] + after).view(np.int64), int(before[n:].view(np.int64)[0])


@F.pandas_udf(ArrayType(LongType()))
def _variant_keys(texts: pd.Series) -> pd.Series:
    """For each line one key per place with the other words, which lines that
    differ there share; then one key per lost word; then the key of the whole."""
    def keys(words: list[str]) -> np.ndarray:
        shorter, whole = variants(words)
        place = (shorter.view(np.uint64) * np.uint64(STEP) + np.arange(len(words), dtype=np.uint64)).view(np.int64)
        return np.concatenate((place, shorter, [whole]))

    return pd.Series([keys(text.split()) for text in texts], dtype=object)


@F.pandas_udf(BooleanType())
def _one_word_apart(left: pd.Series, right: pd.Series) -> pd.Series:
    """Whether two lines are at most one inserted, lost or changed word apart."""
    def close(a: list[str], b: list[str]) -> bool:
        if abs(len(a) - len(b)) > 1:
            return False
        same = 0
        while same < min(len(a), len(b)) and a[same] == b[same]:
            same += 1
        return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]

    return pd.Series([close(a.split(), b.split()) for a, b in zip(left, right)], dtype=bool)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Every line that an earlier one makes redundant: `doc_id`, `line_no`
    (from 0), the earliest such line (`first_doc_id`, `first_line_no`) and
    `edits`, the words that differ (0 or 1).

    Earlier means a smaller doc_id (null last), then line number.  Words are
    compared, not the spaces between them; blank lines are never reported.
    Lines of five words or more also match at one inserted, lost or changed
    word.  Rows that repeat a doc_id are read as one document after another.

    Only lines that share a half with another line emit their deletion
    variants.  Variants meet in minimums per key, so a frequent line costs no
    pairs, and its copies are reported where they were read.
    """
    texts = docs.select("doc_id", "text")
    lines = stored(texts.mapInPandas(_read_lines, "doc_id long, line_no int, line binary, halves array<long>"))
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "line_no")
    distinct = stored(lines.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("n"),
                                                F.any_value("halves").alias("halves")))
    keys = distinct.select("line", F.explode("halves").alias("half"))
    shared = keys.groupBy("half").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a <> b").select("half")
    near = keys.join(shared, "half", "left_semi").select("line").distinct()
    near = stored(distinct.join(near, "line").select("line", "first"))

    split = texts.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "text"))
    wanted = near.select("line", "first", F.col("first.doc_id").alias("d"), F.col("first.line_no").alias("l"))
    near_text = stored(split.join(wanted, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("line_no") == F.col("l")))
                       .where(_name_of("text") == F.col("line"))  # other texts may have the same doc_id
                       .select("line", "first", "text").dropDuplicates(["line"]))
    keys = near_text.select("line", "first", _variant_keys("text").alias("keys"))
    keyed = stored(keys.select("line", "first", ((F.size("keys") - 1) / 2).cast("int").alias("words"), F.posexplode("keys").alias("at", "key"))
                   .select("line", "first", "key", F.when(F.col("at") < F.col("words"), "swap")
                           .when(F.col("at") < 2 * F.col("words"), "long").otherwise("short").alias("side")))
    least = keyed.groupBy("key", "side").agg(F.min(F.struct("first", "line")).alias("earliest"))
    facing = F.when(F.col("side") == "long", "short").when(F.col("side") == "short", "long").otherwise("swap")
    met = (keyed.join(least.withColumn("side", facing), ["key", "side"])
           .where("earliest.first < first").select("line", "earliest").distinct())
    other = near_text.select(F.col("line").alias("other"), F.col("text").alias("other_text"))
    close = (met.join(near_text.select("line", "text"), "line").join(other, F.col("earliest.line") == F.col("other"))
             .where(_one_word_apart("text", "other_text")).groupBy("line").agg(F.min("earliest.first").alias("near")))

    known = stored(distinct.join(close, "line", "left").where("n > 1 or near is not null").select("line", "first", "near", "n"))
    total = distinct.agg(F.sum("n")).first()[0] or 0
    common = F.broadcast(known.where(F.col("n") > COMMON * total))
    rows = lines.select("doc_id", "line_no", "line")
    found = (rows.join(common, "line")
             .unionByName(rows.join(common, "line", "left_anti").join(known.where(F.col("n") <= COMMON * total), "line")))
    earliest = F.least("first", F.coalesce("near", "first"))
    return (found.where((place != F.col("first")) | F.col("near").isNotNull())
            .select("doc_id", "line_no", earliest["doc_id"].alias("first_doc_id"), earliest["line_no"].alias("first_line_no"),
                    F.when(F.col("near") < F.col("first"), 1).otherwise(0).alias("edits")))
