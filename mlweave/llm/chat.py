"""Conversations as training windows with a token budget and a loss mask."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mlweave.llm.tokens import token_count

#: A turn reads `<turn ROLE>`, its text and `</turn>`, each from a line of its own.
#: Backslashes before such a sign in a text gain one, so only real signs have none.
SIGN = r"(\\*</?turn)"
TURN = re.compile(r"(?<!\\)<turn ([^>]*)>\n(.*?)\n(?<!\\)</turn>\n", re.DOTALL)
ESCAPED = re.compile(r"\\" + SIGN)


def turn_text(role: Column, text: Column) -> Column:
    """A turn as it stands in a window.  Null roles and texts count as empty."""
    return F.concat(F.lit("<turn "), F.url_encode(F.coalesce(role, F.lit(""))), F.lit(">\n"),
                    F.regexp_replace(F.coalesce(text, F.lit("")), SIGN, r"\\$1"), F.lit("\n</turn>\n"))


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def read_turns(window: str) -> list[tuple[str, str]]:
    """Role and text of every turn in a window."""
    return [(unquote_plus(role), unescape(text)) for role, text in TURN.findall(window)]


@dataclass
class Turn:
    role: str
    text: str  # as it stands in a window
    tokens: int


def windows(turns: Iterator[Turn], budget: int, history: int) -> Iterator[tuple[list[Turn], int]]:
    """Turns of each window, and how many of the first are repeated.

    A window takes turns until the next would pass the budget.  The prefix sums
    of its tokens say which of its last turns the following window repeats: those
    within `history` tokens that leave room for the next turn.  An opening
    system turn stays in front of all.  Only one window is held at a time.
    """
    system: list[Turn] = []
    held: list[Turn] = []
    used = repeated = 0
    for turn in turns:
        if not system and not held and turn.role == "system":
            system = [turn]
        if used + turn.tokens > budget and len(held) > repeated:
            yield held, repeated
            past = held[len(system):]
            sums = list(accumulate((t.tokens for t in past), initial=0))
            base = sum(t.tokens for t in system)
            room = max(0, min(history, budget - base - turn.tokens))
            held = system + past[bisect_left(sums, sums[-1] - room):]
            repeated, used = len(held), sum(t.tokens for t in held)
        held.append(turn)
        used += turn.tokens
    if held:
        yield held, repeated


def _targets(turns: list[Turn], repeated: int) -> list[dict]:
    """Where the texts of new assistant turns stand in the window."""
    ends = accumulate(len(t.text) for t in turns)
    return [{"start": end - len(t.text) + t.text.index("\n") + 1, "end": end - len("\n</turn>\n")}
            for k, (t, end) in enumerate(zip(turns, ends)) if k >= repeated and t.role == "assistant"]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            yield from batch.slice(at, 256).to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 256) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def training_windows(turns: DataFrame, model_file: str, budget: int = 1024, history: int = 256) -> DataFrame:
    """Format conversations (`conv_id`, `turn`, `role`, `text`) for training.

    One row per window: `conv_id`, `window` (from 0), `text`, its `tokens`, how many
    leading turns are `repeated` from earlier windows, and `loss`, the stretches
    (code points, end exclusive) of assistant texts that are to be learned.  Every
    turn is new in one window, so each assistant text is learned once.  Windows
    hold at most `budget` tokens of the vocabulary in `model_file`; a turn
    that does not fit is never cut but gets a window over the budget.

    Turns follow `turn`, null first; equal ones follow their role and text, and
    repeated rows are turns of their own.  Rows with a null `conv_id` form one
    conversation.  Turns are formatted and counted where they lie and shuffled once;
    a conversation of any length then passes through in order, a window at a time.
    """
    kind = turns.schema["conv_id"].dataType
    whole = turn_text(F.col("role"), F.col("text"))
    rows = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), whole.alias("text"))
            .withColumn("tokens", token_count("text", model_file))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("conv_id", first.schema.field("conv_id").type), ("window", pa.int32()), ("text", pa.string()),
                            ("tokens", pa.int64()), ("repeated", pa.int32()),
                            ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])

        def read() -> Iterator[pa.RecordBatch]:
            yield first
            yield from batches

        def found() -> Iterator[dict]:
            for conversation, group in groupby(_rows(read()), key=lambda row: row["conv_id"]):
                parts = (Turn(row["role"], row["text"], row["tokens"]) for row in group)
                for number, (held, repeated) in enumerate(windows(parts, budget, history)):
                    yield {"conv_id": conversation, "window": number, "text": "".join(t.text for t in held),
                           "tokens": sum(t.tokens for t in held), "repeated": repeated, "loss": _targets(held, repeated)}

        yield from _batches(found(), schema)

    return rows.select("conv_id", "role", "text", "tokens").mapInArrow(
        cut, f"conv_id {kind.simpleString()}, window int, text string, tokens long, repeated int, loss array<struct<start:long,end:long>>")


def read_back(formatted: DataFrame) -> DataFrame:
    """What the windows of `training_windows` say, one row per conversation:
    `n_turns` and a digest of all roles and texts, `loss_chars` and a digest of the
    text under the loss mask, and `formatted_chars` of all windows.

    Windows are read in the order in which they were made, without a shuffle, and
    hashed as they pass.  Call it on the result of `training_windows` itself."""
    kind = formatted.schema["conv_id"].dataType

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("conv_id", first.schema.field("conv_id").type), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                            ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

        def all_batches() -> Iterator[pa.RecordBatch]:
            yield first
            yield from batches

        def found() -> Iterator[dict]:
            for conversation, group in groupby(_rows(all_batches()), key=lambda row: row["conv_id"]):
                turns, loss = hashlib.sha256(), hashlib.sha256()
                n_turns = loss_chars = formatted_chars = 0
                for row in group:
                    new = read_turns(row["text"])[row["repeated"]:]
                    n_turns += len(new)
                    formatted_chars += len(row["text"])
                    for role, text in new:
                        turns.update(f"{role}\n{text}\n".encode())
                    for span in row["loss"]:
                        learned = unescape(row["text"][span["start"]:span["end"]])
                        loss_chars += len(learned)
                        loss.update(learned.encode())
                yield {"conv_id": conversation, "n_turns": n_turns, "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars,
                       "loss_sha256": loss.hexdigest(), "formatted_chars": formatted_chars}

        yield from _batches(found(), schema)

    return formatted.mapInArrow(read, f"conv_id {kind.simpleString()}, n_turns long, turns_sha256 string, "
                                      "loss_chars long, loss_sha256 string, formatted_chars long")
