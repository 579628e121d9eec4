"""Benchmark decontamination by latent semantic retrieval."""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mlweave.llm.common import stored

#: What may surround a word in a stretch without spaces.
AROUND = string.punctuation + "\u00a1\u00ab\u00bb\u00bf\u2018\u2019\u201a\u201c\u201d\u201e\u2013\u2014\u2026"
#: Words of a passage, and the distance between the starts of two.
PASSAGE, STRIDE = 16, 8
LEAST_WORDS = 5
#: Letters of scripts that put no space between words: Thai to Khmer, kana and Han.
UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")
#: Words of a text that are compared at once, a multiple of the stride.
CHUNK = 128 * STRIDE
#: Texts read or searched between two results; bounds what a task holds.
ROWS = 500
#: Benchmark items searched for at once; bounds what a task holds.
ITEMS = 256
#: Random dimensions beyond those kept, which make the fit of the latent space closer.
SPARE = 24
#: Final words of an item that count as its answer.
ANSWER = 5


def words_of(text: str | None) -> list[str]:
    """Lower-cased stretches between spaces without the punctuation around them;
    letters of scripts without spaces stand alone."""
    lower = (text or "").lower()
    if lower.isascii():
        return list(map(str.strip, lower.split(), repeat(string.punctuation)))
    return list(map(str.strip, UNSPACED.sub(r" \1 ", lower).split(), repeat(AROUND)))


def common_length(item: list[int], text: list[int]) -> int:
    """Length of the longest common subsequence, a row of the table at a time
    as the bits of one integer."""
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in text:
        match = row & places.get(word, 0)
        row = (row + match | row - match) & full
    return len(item) - row.bit_count()


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            yield batch.iloc[at:at + ROWS]


def _read_words(vocabulary: dict[str, int]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Word numbers of every text (0: not in the benchmark), and at the end
        in how many of the partition's texts each word occurs."""
        seen = np.zeros(len(vocabulary) + 1, dtype=np.int64)
        here = np.zeros(len(seen), dtype=bool)
        for batch in _parts(batches):
            rows = []
            for text in batch["text"]:
                row = np.array(list(map(vocabulary.get, words_of(text), repeat(0))), dtype=np.int32)
                here[:] = False
                here[row] = True
                seen += here
                rows.append(row)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "text_hash": batch["text_hash"], "words": rows, "seen": None})
        yield pd.DataFrame({"doc_id": pd.array([None], dtype="Int64"), "text_hash": pd.array([None], dtype="Int64"), "words": [None], "seen": [seen]})

    return run


def latent_basis(texts: DataFrame, weight: np.ndarray, rank: int) -> np.ndarray:
    """Leading right singular vectors, words by at most `rank`, of the TF-IDF matrix
    of all passages of `texts` (`words`, numbers), by randomised SVD in one pass.

    Tasks multiply their passages by random directions and back.  Only the sum of
    these products, words by dimensions, reaches the driver (Nystrom's method).
    """
    size, width = len(weight), min(rank + SPARE, len(weight))
    start = np.linalg.qr(np.random.default_rng(7).standard_normal((size, width)))[0]
    scaled = texts.sparkSession.sparkContext.broadcast((weight[:, None] * start).astype(np.float32))

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, fill = np.zeros((width, size)), np.zeros(PASSAGE, dtype=np.int32)
        for batch in _parts(batches):
            # side by side, passages hold every word once
            words = np.concatenate([part for row in batch["words"] for part in (row, fill[:-len(row) % PASSAGE])])
            for at in range(0, len(words), PASSAGE * CHUNK):
                some = words[at:at + PASSAGE * CHUNK]
                passages = scaled.value[some].reshape(-1, PASSAGE, width).sum(axis=1).T
                places = np.flatnonzero(some)
                numbers, holders = some[places], places // PASSAGE
                for sums, products in zip(total, passages):
                    sums += np.bincount(numbers, products[holders], size)
        yield pd.DataFrame({"total": [total.tobytes()]})

    totals = texts.select("words").mapInPandas(multiply, "total binary").rdd.map(lambda r: np.frombuffer(r["total"]))
    product = weight[:, None] * totals.treeAggregate(np.zeros(width * size), np.add, np.add).reshape(width, size).T
    strength, turned = np.linalg.eigh(start.T @ product)
    sound = strength > 1e-6 * strength[-1]
    return np.linalg.svd(product @ (turned[:, sound] / np.sqrt(strength[sound])), full_matrices=False)[0][:, :rank]


@dataclass(frozen=True)
class Searched:
    """Benchmark items as word numbers, and how much each word adds to a passage's
    likeness to each item, scaled so that a passage worth checking has 1 or more."""

    ids: list
    words: list[list[int]]
    times: list[dict[int, int]]  # how often each word stands in an item
    products: np.ndarray  # (words, items)


def least_product(parts: np.ndarray, near: float, verbatim: float, paraphrase: float) -> float:
    """Likeness to an item that a passage needs to be worth checking, given
    what each word of the item adds to it at least.

    It is `near` of what a passage of the item has on average, or less where a
    copy that counts as leaked may have less: the copy keeps at least the
    lightest words allowed, and its best passage an even part of them.  Words
    around a copy take nothing away.
    """
    n = len(parts)
    answer = parts[-ANSWER:].sum()
    rest = np.sort(parts[:-ANSWER])[:max(0, ceil(paraphrase * n - 1e-9) - ANSWER)].sum()
    lightest = min(np.sort(parts)[:ceil(verbatim * n - 1e-9)].sum(), answer + rest)
    passages = ceil((n + STRIDE - 1) / PASSAGE)  # side by side, they hold the copy wherever it starts
    return min(near * parts.sum() * min(1.0, PASSAGE / n), lightest / passages)


def leaks_in(row: np.ndarray, items: Searched, verbatim: float, paraphrase: float) -> list[tuple]:
    """(item, share of its words found in order, first word) per leaked item."""
    best: dict[int, tuple[float, int]] = {}
    checked: dict[int, int] = {}
    row = np.append(row, np.zeros(-len(row) % STRIDE, dtype=row.dtype))
    for at in range(0, len(row), CHUNK):
        # a passage is two strides, so each word's products are added up once
        part = items.products[row[at:at + CHUNK + STRIDE]].reshape(-1, STRIDE, len(items.ids)).sum(axis=1)
        near = part[:-1] + part[1:] if len(part) > 1 else part
        for p, i in zip(*np.nonzero(near >= 1)):
            item, start = items.words[i], at + int(p) * STRIDE
            if start < checked.get(i, -1):
                continue  # the span checked last holds this passage and the item around it
            low, high = max(0, start - len(item)), start + PASSAGE + 2 * len(item)
            checked[i] = start + len(item)
            span = row[low:high].tolist()
            if sum(map(items.times[i].__getitem__, items.times[i].keys() & span)) < paraphrase * len(item) - 1e-9:
                continue  # too few words of the item, in whatever order
            share = common_length(item, span) / len(item)
            if share >= verbatim or share >= paraphrase and _holds(span, item[-ANSWER:]):
                best[i] = max(best.get(i, (0.0, 0)), (share, -low))
    return [(items.ids[i], share, -low) for i, (share, low) in best.items()]


def _holds(span: list[int], answer: list[int]) -> bool:
    return any(span[i:i + len(answer)] == answer for i in range(len(span) - len(answer) + 1))


def find_leaks(docs: DataFrame, benchmark: DataFrame, rank: int = 40, near: float = 0.4,
               verbatim: float = 0.8, paraphrase: float = 0.6) -> DataFrame:
    """Benchmark items (`item_id`, `text`) that documents contain.

    One row per document and item: `doc_id`, `text_hash`, `item_id`, `share` of
    the item's words found in order (longest common subsequence) and
    `first_word`, where the searched span starts.

    Passages of all documents are compared with the items in a latent space of
    `rank` dimensions, fitted to all those passages.  Words thus count for an item
    that holds others used like them.  As the space is smaller than the benchmark,
    an item's own words count at least as much as without it, and no word counts
    against an item: every copy with words changed in place is checked, whatever
    surrounds it.  Documents' texts are read once.  An item
    counts as leaked if at least `verbatim` of it is found, or at least
    `paraphrase` of it together with its answer, the final words.  Items under
    five words are too common to search for; in scripts without spaces a letter
    is a word.  Null and empty texts leak nothing; repeated rows give repeated
    results.
    """
    spark = docs.sparkSession
    chosen = benchmark.select("item_id", "text").dropDuplicates()
    items = [(i, w) for i, t in chosen.toPandas().itertuples(index=False) if len(w := words_of(t)) >= LEAST_WORDS]
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    if not items:
        return spark.createDataFrame([], f"doc_id long, text_hash long, item_id {id_type}, share double, first_word long")
    vocabulary = {w: k + 1 for k, w in enumerate(sorted({w for _, words in items for w in words}))}
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    read = stored(texts.mapInPandas(_read_words(vocabulary), "doc_id long, text_hash long, words array<int>, seen array<long>"))
    total = read.where("seen is null").count()
    counts = reduce(np.add, (np.array(r["seen"]) for r in read.where("seen is not null").select("seen").toLocalIterator()))
    weight = np.log((1 + total) / (1 + counts)) + 0.1  # the commonest words count a little
    weight[0] = 0
    numbered = [(i, np.array([vocabulary[w] for w in words])) for i, words in items]
    rows = read.where("seen is null").select("doc_id", "text_hash", "words")
    basis = latent_basis(rows, weight, rank)
    return reduce(DataFrame.union, (_search(rows, id_type, numbered[at:at + ITEMS], weight, basis, near, verbatim, paraphrase)
                                    for at in range(0, len(numbered), ITEMS)))


def likeness(items: list[np.ndarray], weight: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each word adds to a passage's product with each item (words by items):
    by its TF-IDF weight alone, and in latent space."""
    vectors = np.zeros((len(weight), len(items)))
    for i, words in enumerate(items):
        np.add.at(vectors[:, i], words, weight[words])
    return weight[:, None] * vectors, weight[:, None] * (basis @ (basis.T @ vectors))


def _search(rows: DataFrame, id_type: str, items: list[tuple], weight: np.ndarray, basis: np.ndarray, near: float, verbatim: float, paraphrase: float) -> DataFrame:
    numbers = [words for _, words in items]
    own, latent = likeness(numbers, weight, basis)
    least = np.array([least_product(own[w, i], near, verbatim, paraphrase) for i, w in enumerate(numbers)])
    products = (np.maximum(own, latent) / (least * (1 - 1e-3))).astype(np.float32)
    words = [w.tolist() for w in numbers]
    searched = rows.sparkSession.sparkContext.broadcast(
        Searched([i for i, _ in items], words, [dict(Counter(w)) for w in words], products))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _parts(batches):
            found = [(d, h, *leak) for d, h, w in zip(batch["doc_id"].array, batch["text_hash"], batch["words"])
                     for leak in leaks_in(w, searched.value, verbatim, paraphrase)]
            yield pd.DataFrame(found, columns=["doc_id", "text_hash", "item_id", "share", "first_word"]).astype({"doc_id": "Int64"})

    return rows.mapInPandas(search, f"doc_id long, text_hash long, item_id {id_type}, share double, first_word long")


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` without those that hold a benchmark item."""
    leaked = stored(find_leaks(docs, benchmark).select(F.col("doc_id").alias("_d"), F.col("text_hash").alias("_h")).distinct())
    return docs.join(leaked, F.col("doc_id").eqNullSafe(F.col("_d")) & (F.xxhash64("text") == F.col("_h")), "left_anti")
