"""Token counts of whole texts by byte-pair merging."""

from __future__ import annotations

import re
from heapq import heapify, heappop, heappush

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: A run of spaces with the word behind it; no piece reaches past its end.
SEGMENT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def read_ranks(model_file: str) -> dict[str, float]:
    """Merge rank (lowest first) of every ordinary piece of a vocabulary."""
    pieces = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ordinary = (i for i in range(pieces.get_piece_size())
                if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i) or pieces.is_unused(i)))
    return {pieces.id_to_piece(i): -pieces.get_score(i) for i in ordinary}


def merged_length(text: str, ranks: dict[str, float]) -> int:
    """Number of tokens of one segment: its characters, less one for every
    merge; a character outside the vocabulary counts its UTF-8 bytes.

    A heap holds the adjacent pairs that form a piece; linked neighbours let
    each merge touch two pairs only, so the cost is n log n for any length.
    """
    symbols: list[str | None] = list(text)
    n = len(symbols)
    heap = [(ranks[pair], i, pair) for i in range(n - 1) if (pair := text[i:i + 2]) in ranks]
    heapify(heap)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    merges = 0
    while heap:
        _, i, piece = heappop(heap)
        j = after[i]
        if symbols[i] is None or j >= n or symbols[i] + symbols[j] != piece:
            continue  # one of its sides has merged otherwise
        symbols[i], symbols[j], after[i] = piece, None, after[j]
        merges += 1
        if after[i] < n:
            before[after[i]] = i
            if (pair := piece + symbols[after[i]]) in ranks:
                heappush(heap, (ranks[pair], i, pair))
        if before[i] >= 0 and (pair := symbols[before[i]] + piece) in ranks:
            heappush(heap, (ranks[pair], before[i], pair))
    if text.removeprefix(SPACE).isascii():
        return n - merges
    return n - merges + sum(len(s.encode("utf-8", "surrogatepass")) - 1
                            for s in symbols if s is not None and len(s) == 1 and s > "\x7f" and s not in ranks)


class SegmentCounts(dict):
    """Token counts by word (without the space before it), remembered up to
    `limit` words; beyond it the memory starts afresh."""

    def __init__(self, ranks: dict[str, float], limit: int = 1_000_000):
        super().__init__()
        self.ranks, self.limit = ranks, limit
        self.splits_lines = not any("\n" in piece for piece in ranks)

    def __missing__(self, word: str) -> int:
        return self.count(SPACE + word, word)

    def count(self, segment: str, key: str) -> int:
        if self.splits_lines and "\n" in segment:
            return segment.count("\n") + sum(self.inner(part) for part in segment.split("\n") if part)
        found = merged_length(segment, self.ranks)
        if len(segment) < 40:
            if len(self) >= self.limit:
                self.clear()
            self[key] = found
        return found

    def inner(self, part: str) -> int:
        """Of text that may start without a space."""
        if part[0] == SPACE:
            return self[part[1:]]
        key = f" {part}"  # no word holds a space, so these keys are free
        return self[key] if key in self else self.count(part, key)

    def of_text(self, text: str) -> int:
        if not text:
            return 0
        words = text.split(" ")
        if "" in words or SPACE in text:
            marked = SPACE + text.replace(" ", SPACE)
            return sum(self.count(s, f"  {s}") if (f"  {s}") not in self else self[f"  {s}"]
                       for s in SEGMENT.findall(marked))
        return sum(map(self.__getitem__, words))


_COUNTS: dict[int, SegmentCounts] = {}


def _counts(key: int, ranks: dict[str, float]) -> SegmentCounts:
    """One memory per Python worker and vocabulary, kept between tasks."""
    if key not in _COUNTS:
        _COUNTS.clear()
        _COUNTS[key] = SegmentCounts(ranks)
    return _COUNTS[key]


def token_count(text: str | Column, model_file: str) -> Column:
    """Column expression: tokens of a text column under the BPE vocabulary in
    `model_file` (read here, so that executors need no copy of the file).
    Null and empty texts have 0 tokens."""
    ranks = read_ranks(model_file)
    key = hash(frozenset(ranks.items()))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counts = _counts(key, ranks)
        return texts.map(lambda t: counts.of_text(t) if t else 0).astype("int64")

    return count(text)


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """`docs` with `n_bytes` (UTF-8), `n_tokens` and `over_limit` (more than
    `limit` tokens) in place of the text.  Columns of these names that `docs`
    has are replaced; every row stays, also repeated ones."""
    text = F.coalesce("text", F.lit(""))
    kept = [c for c in docs.columns if c.lower() not in ("text", "n_bytes", "n_tokens", "over_limit")]
    counted = docs.select(*kept, F.octet_length(text).cast("long").alias("n_bytes"),
                          token_count(text, model_file).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
