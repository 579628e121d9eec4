"""Language identification with language-bitmask n-gram filters."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

UNKNOWN = "und"
GRAM = 5
HASHES = 3
#: N-grams that are looked up or counted at once; bounds the memory for long texts.
CHUNK = 1 << 20
#: Every ASCII byte that is no letter becomes a space.
LETTERS_ONLY = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
#: Odd multipliers of the filter's hash functions (fractions of the golden
#: ratio, of sqrt(2) and of sqrt(3)).
MULTIPLIERS = (0x9E3779B97F4A7C15, 0x6A09E667F3BCC909, 0xBB67AE8584CAA73B)


@dataclass(frozen=True)
class LanguageFilters:
    """One Bloom filter per language, stored bit by bit side by side:
    `masks[w, slot]` has bit b set if the filter of language 64 w + b has that
    slot set, so one look-up answers for all languages."""

    languages: tuple[str, ...]
    masks: np.ndarray  # uint64, (words, slots)
    false_positive: np.ndarray  # per language


def grams(text: str) -> np.ndarray:
    """Every five-byte n-gram of the lower-cased letters, words apart by one
    space, as integers; whole text, in order, repeats included."""
    raw = text.lower().encode("utf-8", "replace").translate(LETTERS_ONLY)
    line = np.frombuffer(b" " + b" ".join(raw.split()) + b" ", dtype=np.uint8).astype(np.uint64)
    n = len(line) - GRAM + 1
    if n <= 0:
        return np.array([int.from_bytes(line.astype(np.uint8).tobytes(), "big")], dtype=np.uint64)
    found = line[:n].copy()
    for k in range(1, GRAM):
        found <<= np.uint64(8)
        found |= line[k:k + n]
    return found


def slots(found: np.ndarray, size: int) -> Iterator[np.ndarray]:
    shift = np.uint64(65 - size.bit_length())
    for multiplier in MULTIPLIERS[:HASHES]:
        yield (found * np.uint64(multiplier)) >> shift


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            waiting, size = [], 0
            for last, text in enumerate(texts, 1 - len(texts)):
                waiting.append(grams(text))
                size += len(waiting[-1])
                if size >= CHUNK or last == 0:
                    found, n = np.unique(np.concatenate(waiting), return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": found.astype(np.int64), "n": n})
                    waiting, size = [], 0


def fit_filters(labelled: DataFrame, docs_per_language: int = 3000, grams_per_language: int = 30_000,
                rarest: float = 0.1) -> LanguageFilters:
    """Learn the filters from rows with `text` and `lang`.

    Fits on a sample of about `docs_per_language` rows of each language,
    chosen by a hash of the text.  A language's filter holds its
    `grams_per_language` most frequent n-grams, without those that some other
    language uses more than 1 / `rarest` times as often (quoted foreign lines).
    Null texts and languages are ignored.  If nothing is left to learn, the model
    knows no language.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilters((), np.zeros((0, 1), dtype=np.uint64), np.zeros(0))
    languages = tuple(sorted(sizes))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, docs_per_language / sizes[k]))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
    counts = (labelled.where(draw < share[F.col("lang")])
              .mapInPandas(_count_grams, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    rate = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    frequent = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (counts.withColumn("rate", rate).withColumn("rank", F.row_number().over(frequent))
           .where(F.col("rank") <= grams_per_language)
           .withColumn("best", F.max("rate").over(Window.partitionBy("gram")))
           .where(F.col("rate") >= rarest * F.col("best"))
           .select("lang", "gram").toPandas())
    size = 1 << int(np.ceil(np.log2(grams_per_language * HASHES * 4)))
    masks = np.zeros(((len(languages) + 63) // 64, size), dtype=np.uint64)
    for k, lang in enumerate(languages):
        own = top.loc[top["lang"] == lang, "gram"].to_numpy(np.int64).astype(np.uint64)
        for slot in slots(own, size):
            masks[k // 64, slot] |= np.uint64(1 << (k % 64))
    filled = np.array([np.mean(masks[k // 64] >> np.uint64(k % 64) & np.uint64(1)) for k in range(len(languages))])
    return LanguageFilters(languages, masks, filled ** HASHES)


def coverage(text: str, model: LanguageFilters) -> np.ndarray:
    """Share of the text's n-grams that each language contains, corrected for
    the filter's false positives."""
    found = grams(text)
    hits = np.zeros(len(model.languages))
    for start in range(0, len(found), CHUNK):
        at = list(slots(found[start:start + CHUNK], model.masks.shape[1]))
        for word, table in enumerate(model.masks):
            both = table[at[0]]
            for slot in at[1:]:
                both = both & table[slot]
            for k in range(word * 64, min(len(hits), word * 64 + 64)):
                hits[k] += np.count_nonzero(both & np.uint64(1 << (k % 64)))
    return np.clip((hits / len(found) - model.false_positive) / (1 - model.false_positive), 0.0, 1.0)


def language_of(text: str | Column, model: LanguageFilters) -> Column:
    """Struct column (lang, score) for a text column.

    `lang` is the language that contains most of the text's n-grams (the first
    in code-point order on a tie), `score` the share it contains, 0 to 1.
    Null texts, texts without a letter, and all texts if the model knows no
    language, give `und` and 0.
    """
    shared = [model.languages, model.masks, model.false_positive]

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        filters = LanguageFilters(*shared)
        rows = []
        for text in texts:
            if text is None or not filters.languages or not any(map(str.isalpha, text)):
                rows.append((UNKNOWN, 0.0))
                continue
            shares = coverage(text, filters)
            best = int(shares.argmax())
            rows.append((filters.languages[best], float(shares[best])))
        return pd.DataFrame(rows, columns=["lang", "score"])

    return identify(text)


def keep_known(docs: DataFrame, least_score: float) -> DataFrame:
    """`docs` without those in no learned language: texts without letters and
    texts of which no language contains `least_score` of the n-grams.  Texts too
    short for an n-gram tell nothing about their language and stay.  Learns
    from the labelled rows of `docs`; without any, every text with a letter
    stays."""
    if docs.where("text is not null and lang is not null").isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", language_of("text", fit_filters(docs)))
    letters = F.trim(F.regexp_replace(F.lower("text"), r"[\x00-\x7F&&[^a-z]]+", " "))
    short = F.octet_length(letters) + 2 < GRAM
    known = (F.col("_found.lang") != UNKNOWN) & ((F.col("_found.score") >= least_score) | short)
    return found.where(known).drop("_found")
