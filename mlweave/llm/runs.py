"""Periodic runs of words in texts, and texts without the repeats."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from mlweave.llm.common import text_parts

#: Positions modulo SPAN that are sorted.  Every distance is a difference of two
#: of them, so any two positions reach sorted ones after the same few words.
COVER, SPAN = (0, 1, 3, 9), 13
#: Pairs of equal words that are extended at once.
PAIRS = 1 << 20


def _meeting() -> np.ndarray:
    """Words until positions of two given remainders are both in the cover."""
    inside = np.isin(np.arange(2 * SPAN) % SPAN, COVER)
    return np.array([[next(d for d in range(SPAN) if inside[a + d] and inside[b + d]) for b in range(SPAN)] for a in range(SPAN)])


MEETING = _meeting()


class Extensions:
    """Longest common extensions of a sequence in which every text ends with a
    number of its own, so that no two suffixes are equal.

    Suffixes at covered positions are sorted, by their first words and then by
    doubling.  `least[k]` holds the fewest words shared by neighbours among 2^k + 1
    sorted suffixes; two lookups answer any pair.
    """

    def __init__(self, sequence: np.ndarray):
        self.sequence = np.concatenate((sequence, np.zeros(SPAN, dtype=np.int32)))
        start = np.flatnonzero(np.isin(np.arange(SPAN), COVER)[np.arange(len(sequence)) % SPAN])
        self.number = np.cumsum(np.isin(np.arange(SPAN), COVER)) - 1  # of a covered position in its block
        heads = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(self.sequence, SPAN)[start])
        order = np.argsort(heads.view(f"S{heads.itemsize * SPAN}").ravel())
        ordered = heads[order]
        ranks = [self._ranks(order, (ordered[1:] != ordered[:-1]).any(axis=1))]
        while ranks[-1][order[-1]] < len(start) - 1:
            step = len(COVER) << len(ranks) - 1
            after = np.zeros(len(start), dtype=np.int64)
            after[:-step] = ranks[-1][step:]
            key = ranks[-1] * len(start) + after
            order = np.argsort(key)
            ranks.append(self._ranks(order, np.diff(key[order]) != 0))
        self.place = ranks[-1]
        self.least = [self._shared(start, order, ranks)]
        while 2 << len(self.least) - 1 < len(order):
            half = 1 << len(self.least) - 1
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    @staticmethod
    def _ranks(order: np.ndarray, differs: np.ndarray) -> np.ndarray:
        ranks = np.empty(len(order), dtype=np.int64)
        ranks[order] = np.concatenate(([0], np.cumsum(differs)))
        return ranks

    def _shared(self, start: np.ndarray, order: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
        """Words shared by each sorted suffix and the next."""
        a, b = order[:-1].copy(), order[1:].copy()
        for level in range(len(ranks) - 1, -1, -1):
            same = ranks[level][a] == ranks[level][b]
            a[same] += len(COVER) << level
            b[same] += len(COVER) << level
        return start[a] - start[order[:-1]] + self._compare(start[a], start[b], np.full(len(a), SPAN))

    def _compare(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from `i` and `j` on, word by word, up to `most` (at most SPAN)."""
        length = np.zeros(len(i), dtype=np.int64)
        alive = np.flatnonzero(most > 0)
        for k in range(SPAN):
            alive = alive[self.sequence[i[alive] + k] == self.sequence[j[alive] + k]]
            length[alive] = k + 1
            alive = alive[most[alive] > k + 1]
            if not len(alive):
                break
        return length

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words from `i` on equal those from `j` on; no `i` equals its `j`."""
        most = MEETING[i % SPAN, j % SPAN]
        length = self._compare(i, j, most)
        met = np.flatnonzero(length == most)
        a, b = (self.place[at // SPAN * len(COVER) + self.number[at % SPAN]] for at in (i[met] + most[met], j[met] + most[met]))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            at = level == k
            row = self.least[k]
            length[met[at]] += np.minimum(row[low[at]], row[high[at] - (1 << k)])
        return length


def periodic_runs(sequence: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First position, end and smallest period of every run in `sequence`.

    `ends` are the positions after the texts, longest text first; a number that
    occurs once stands there and at 0.  A run of period p covers two
    neighbours on the grid 0, p, 2p, ..., so equal words there are extended both
    ways; all grids together have n log n points.  A stretch found for
    several periods is one run, of the smallest.
    """
    lengths = np.diff(ends, prepend=0) - 1
    forward = backward = None
    found, pairs, waiting = [], [], 0

    def extend() -> None:
        nonlocal forward, backward
        if forward is None:
            forward, backward = Extensions(sequence), Extensions(sequence[::-1])
        at, period = (np.concatenate(side) for side in zip(*pairs))
        end = at + period + forward.common(at, at + period)
        start = at - backward.common(len(sequence) - at, len(sequence) - at - period)
        long = end - start >= np.maximum(least, 2 * period)
        rows = np.stack((start[long], end[long], period[long]))
        found.append(np.unique(rows, axis=1))

    for period in range(1, int(lengths[0]) // 2 + 1 if len(lengths) else 0):
        texts = np.searchsorted(-lengths, -max(least, 2 * period), side="right")
        if not texts:
            break
        stop = ends[texts - 1]
        at = np.flatnonzero(sequence[:stop - period:period] == sequence[period:stop:period]) * period
        if len(at):
            pairs.append((at, np.full(len(at), period)))
            waiting += len(at)
        if waiting >= PAIRS:
            extend()
            pairs, waiting = [], 0
    if pairs:
        extend()
    if not found:
        return (np.zeros(0, dtype=np.int64),) * 3
    start, end, period = np.unique(np.concatenate(found, axis=1), axis=1)  # sorted by start, end, period
    first = np.concatenate(([True], (np.diff(start) != 0) | (np.diff(end) != 0)))[:len(start)]
    return start[first], end[first], period[first]


def _read(texts: pa.Array, least: int) -> tuple[pa.Array, pa.Array]:
    """Runs of every text, and the text without their repeats."""
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    words, bounds = split.flatten(), split.offsets.to_numpy() - split.offsets[0].as_py()
    real = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate(([0], np.cumsum(real.to_numpy(zero_copy_only=False))))
    bounds, words = before[bounds], words.filter(real)
    lengths = np.diff(bounds)

    # longest text first, each with a number of its own behind it and one at the very start
    order = np.argsort(-lengths, kind="stable")
    ends = np.cumsum(lengths[order] + 1)
    begins = np.empty(len(order), dtype=np.int64)
    begins[order] = ends - lengths[order]
    place = np.arange(len(words)) + np.repeat(begins - bounds[:-1], lengths)
    sequence = np.empty(len(words) + len(order) + 1, dtype=np.int32)
    sequence[np.concatenate(([0], ends))] = np.arange(len(order) + 1)
    sequence[place] = words.dictionary_encode().indices.to_numpy() + len(order) + 1

    start, end, period = periodic_runs(sequence, ends, least)
    text = order[np.searchsorted(ends, start)]
    sort = np.lexsort((period, start, text))
    rows = pa.StructArray.from_arrays([pa.array(x[sort]) for x in (start - begins[text], end - start, period)], ["start", "length", "period"])
    runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(text[sort], np.arange(len(order) + 1)).astype(np.int32)), rows)

    change = np.bincount(start + period, minlength=len(sequence) + 1) - np.bincount(end, minlength=len(sequence) + 1)
    kept = np.cumsum(change)[place] == 0
    offsets = np.concatenate(([0], np.cumsum(kept)))[bounds].astype(np.int32)
    return runs, pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), words.filter(pa.array(kept))), " ")


def find_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """`docs` with the periodic `runs` of every text, and the text `collapsed`.

    A run is a stretch of words in which words `period` apart are equal, of at
    least `least` words and two periods, that no neighbouring word extends.  `runs`
    lists `start` (word, from 0), `length` and smallest `period`, by start and
    period.  `collapsed` keeps each run's first period only, with one space
    between words.  White space is that of ASCII.

    Texts are read whole, many short ones at once; memory grows with the
    longest text only.  Null and empty texts have no runs and collapse to an empty
    text.  Repeated rows stay; columns named `runs` or `collapsed` are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in ("runs", "collapsed")]
    rows = docs.select(*kept)
    name = next(c for c in kept if c.lower() == "text")
    added = StructType.fromDDL("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    schema = StructType([*rows.schema.fields, *added.fields])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches, name):
            runs, collapsed = _read(part.column(name), least)
            yield pa.RecordBatch.from_arrays([*part.columns, runs, collapsed], [*part.schema.names, "runs", "collapsed"])

    return rows.mapInArrow(read, schema)
