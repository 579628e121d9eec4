"""Alignment of the tokens that two tokenizers make of the same texts."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from mlweave.llm.common import text_parts
from mlweave.sources.tables import stored

#: How byte-level vocabularies split texts before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space behind a character that is none: both tokenizers start a token there,
#: whatever surrounds it.
CUT = re.compile(r"(?<=\S) ")
LOOSE = re.compile(r"^ |\s ")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself
    if printable, else the next free one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


@dataclass
class Tokens:
    """Ids in the order of the words they spell, and how many each word has."""

    ids: np.ndarray
    per_word: np.ndarray

    def only(self, words: np.ndarray) -> Tokens:
        return Tokens(self.ids[np.repeat(words, self.per_word)], self.per_word * words)


@dataclass
class Tokenizers:
    """Two tokenizers as data that executors can be sent: `ranks` of a
    byte-level vocabulary, whose ids follow the order of merges, and a
    SentencePiece `model`.  Each worker builds them once."""

    ranks: dict[bytes, int]
    model: bytes

    @classmethod
    def read(cls, byte_level_file: str, piece_file: str) -> Tokenizers:
        with open(byte_level_file, encoding="utf-8") as file:
            content = json.load(file)
        letters = byte_letters()
        special = {t["content"] for t in content["added_tokens"]}
        vocabulary = content["model"]["vocab"]
        with open(piece_file, "rb") as file:
            return cls({bytes(letters[c] for c in t): i for t, i in vocabulary.items() if t not in special}, file.read())

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "model": self.model}

    @cached_property
    def levels(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("byte level", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def pieces(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def left_sizes(self) -> np.ndarray:
        """Bytes of each token of the byte-level vocabulary."""
        sizes = np.zeros(max(self.ranks.values()) + 1, dtype=np.int64)
        sizes[list(self.ranks.values())] = list(map(len, self.ranks))
        return sizes

    @cached_property
    def spelled(self) -> pa.Array:
        """Bytes that each piece stands for."""
        names = self.pieces.id_to_piece(list(range(self.pieces.get_piece_size())))
        return pa.array([bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode()
                         for i, p in enumerate(names)], pa.binary())

    def left(self, words: list[str]) -> Tokens:
        """Byte-level tokens of every word with a space before it."""
        ids = self.levels.encode_ordinary
        # words that end in white space would mix with the next; all others are read at once
        loose = [k for k, w in enumerate(words) if not w or w[-1].isspace()]
        alone = {k: ids(f" {words[k]}") for k in loose}
        tight = np.ones(len(words), dtype=bool)
        tight[loose] = False
        flat = np.array(ids("".join(f" {w}" for k, w in enumerate(words) if tight[k])), dtype=np.int64)
        ends = np.cumsum([len(w.encode()) + 1 for k, w in enumerate(words) if tight[k]])
        stops = np.searchsorted(np.cumsum(self.left_sizes[flat]), ends) + 1
        per_word = np.zeros(len(words), dtype=np.int64)
        per_word[tight] = np.diff(stops, prepend=0)
        if not alone:
            return Tokens(flat, per_word)
        per_word[loose] = list(map(len, alone.values()))
        merged = np.empty(per_word.sum(), dtype=np.int64)
        from_tight = np.repeat(tight, per_word)
        merged[from_tight], merged[~from_tight] = flat, list(chain.from_iterable(alone.values()))
        return Tokens(merged, per_word)

    def right(self, words: list[str]) -> Tokens:
        """Pieces of every word; the tokenizer puts the space before it."""
        found = self.pieces.encode(words, num_threads=1)
        if "" in words:  # a space at the end of a text
            found[words.index("")] = [self.pieces.piece_to_id("▁")]
        return Tokens(np.array(list(chain.from_iterable(found)), dtype=np.int64), np.array(list(map(len, found)), dtype=np.int64))


def group_tokens(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the groups of overlapping tokens, given where the tokens of two
    gapless sequences over the same bytes end.

    Every token points to the token farthest right that it overlaps, the last
    of a group to itself.  Following two pointers at once halves the way each
    time, until all point to the last token of their group.
    """
    n = len(left)
    over = np.searchsorted(right, left)  # the other side's token that holds a token's last byte
    under = np.searchsorted(left, right)
    after = np.concatenate((np.where(right[over] > left, n + over, np.arange(n)), under))
    while (further := after[after]).tobytes() != after.tobytes():
        after = further
    last, group = np.unique(after, return_inverse=True)
    return group[:n], group[n:]


def _lists(lengths: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(lengths))), pa.int32()), values)


@dataclass
class Words:
    """Distinct words of a part of the texts with their aligned tokens."""

    counts: np.ndarray   # per word: tokens left, tokens right, groups, links
    groups: pa.Array     # `a1,a2|b1;a3|b2`
    links: np.ndarray    # linked ids, left << 32 | right, word by word


def align_words(words: list[str], tokenizers: Tokenizers) -> Words:
    """Words that the right tokenizer does not spell get no tokens."""
    left, right = tokenizers.left(words), tokenizers.right(words)
    spelled = pc.binary_join(_lists(right.per_word, tokenizers.spelled.take(pa.array(right.ids))), b"")
    same = pc.equal(spelled, pa.array([f" {w}".encode() for w in words], pa.binary())).to_numpy(zero_copy_only=False)
    left, right = left.only(same), right.only(same)
    left_ends = np.cumsum(tokenizers.left_sizes[left.ids])
    right_ends = np.cumsum(pc.binary_length(tokenizers.spelled).to_numpy()[right.ids])
    left_group, right_group = group_tokens(left_ends, right_ends)

    # every stretch between two neighbouring ends lies in one token of each side: a link
    cuts = np.union1d(left_ends, right_ends)
    a, b = np.searchsorted(left_ends, cuts), np.searchsorted(right_ends, cuts)
    word = np.repeat(np.arange(len(words)), left.per_word)
    last = np.flatnonzero(np.diff(left_group, append=-1))
    counts = np.stack((left.per_word, right.per_word, *(np.bincount(word[x], minlength=len(words)) for x in (last, a))), axis=1)

    # ids in the order of groups, left before right, each with the sign that follows it
    side = np.concatenate((2 * left_group, 2 * right_group + 1))
    order = np.argsort(side, kind="stable")
    owner = np.concatenate((word, np.repeat(np.arange(len(words)), right.per_word)))[order]
    step = np.diff(side[order], append=-1)
    sign = np.where(np.diff(owner, append=-1) != 0, 0, np.where(step == 0, 1, np.where(side[order] % 2 == 0, 2, 3)))
    ids = pa.array(np.concatenate((left.ids, right.ids))[order]).cast(pa.string())
    listed = pc.binary_join_element_wise(ids, pa.array(["", ",", "|", ";"]).take(pa.array(sign)), "")
    return Words(counts, pc.binary_join(_lists(left.per_word + right.per_word, listed), ""), left.ids[a] << 32 | right.ids[b])


def _align(texts: pa.Array, tokenizers: Tokenizers) -> list[pa.Array]:
    """Counts, groups and links of every text."""
    split = [[] if not t else CUT.split(t) if LOOSE.search(t) else t.split(" ") for t in texts.to_pylist()]
    distinct = {w: k for k, w in enumerate(dict.fromkeys(chain.from_iterable(split)))}
    word = np.fromiter(map(distinct.__getitem__, chain.from_iterable(split)), dtype=np.int64)
    aligned = align_words(list(distinct), tokenizers)
    text = np.repeat(np.arange(len(split)), list(map(len, split)))
    spelled = np.bincount(text[aligned.counts[word, 0] == 0], minlength=len(split)) == 0  # else the text has no tokens
    word, text = word[spelled[text]], text[spelled[text]]

    counts = [np.bincount(text, weights=aligned.counts[word, k], minlength=len(split)).astype(np.int64) for k in range(4)]
    groups = pc.binary_join(_lists(np.bincount(text, minlength=len(split)), aligned.groups.take(pa.array(word))), ";")

    # links of all words in turn, equal ones of a text counted together
    n = aligned.counts[:, 3]
    first = (np.cumsum(n) - n)[word]
    n = n[word]
    at = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
    kinds, kind = np.unique(aligned.links, return_inverse=True)
    key, times = np.unique(np.repeat(text, n) * max(1, len(kinds)) + kind[at], return_counts=True)
    owner, link = np.divmod(key, max(1, len(kinds)))
    rows = pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in (kinds[link] >> 32, kinds[link] & 0xFFFFFFFF, times)],
                                      ["left", "right", "times"])
    return [*map(pa.array, counts), groups, _lists(np.bincount(owner, minlength=len(split)), rows)]


ALIGNED = ["n_left", "n_right", "n_groups", "n_links", "groups", "links"]


def align_tokens(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """`docs` with their texts replaced by aligned tokens.

    Both tokenizers read a space and the text; strings of special tokens are
    plain text.  Byte offsets where tokens of both end cut them into groups:
    `groups` lists them as `a1,a2|b1;a3|b2,b3`, ids of the left and right tokenizer
    in order.  `links` holds each pair of ids whose tokens overlap, and how many
    `times` they do.  `n_left`, `n_right`, `n_groups` and `n_links` count.

    Each distinct word of about a megabyte of texts is tokenized once.  Null and
    empty texts, and those that the tokens do not spell, have no tokens.
    Repeated rows stay; columns of the names above are replaced.
    """
    rows = docs.select("text", *(c for c in docs.columns if c.lower() not in ("text", *ALIGNED)))
    others = rows.columns[1:]
    added = StructType.fromDDL(", ".join(f"{c} long" for c in ALIGNED[:4]) + ", groups string, links array<struct<left:int,right:int,times:int>>")
    schema = StructType([*rows.schema.fields[1:], *added.fields])
    sent = docs.sparkSession.sparkContext.broadcast(tokenizers)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches, "text"):
            yield pa.RecordBatch.from_arrays([*part.columns[1:], *_align(part.column(0), sent.value)], [*others, *ALIGNED])

    return rows.mapInArrow(align, schema)


def link_support(aligned: DataFrame) -> DataFrame:
    """`aligned` with how well all texts support its links, in place of `links`.

    A pair of ids counts as often as it is linked anywhere.  `count_sum` adds up
    the counts of a row's links; `n_best` says how many of them have the highest
    count of their right id, ties included.  Rows without links have 0.
    """
    rows = stored(aligned.withColumn("_row", F.monotonically_increasing_id()))
    links = rows.select("_row", F.inline("links"))
    best = Window.partitionBy("right")
    pairs = stored(links.groupBy("left", "right").agg(F.sum("times").alias("count"))
                   .withColumn("best", F.col("count") == F.max("count").over(best)))
    support = (links.join(pairs, ["left", "right"]).groupBy("_row")
               .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                    F.sum(F.col("times") * F.col("count")).alias("count_sum")))
    others = [c for c in aligned.columns if c.lower() not in ("links", "n_best", "count_sum")]
    return (rows.join(support, "_row", "left")
            .select(*others, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum"))))
