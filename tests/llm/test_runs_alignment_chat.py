"""Periodic runs, token alignment and chat windows against plain versions, on
small made-up texts."""

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mlweave.llm import alignment, chat, queries, runs

DOCS = "doc_id long, text string, runs string, links string, n_left string, _row string"


def documents(spark, texts):
    """Made-up texts with an empty, a missing and a repeated row, and columns
    that are named like results."""
    rows = [(i, t, "x", "x", "x", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, None, None, None, None, None), (-1, "", "x", "x", "x", "x")], DOCS)


def plain_runs(words, least):
    """Every stretch in which words `period` apart are equal, shortest period first."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = max(end, start + 1)
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs_of_random_words(spark):
    draw = random.Random(4)
    texts = []
    for _ in range(300):
        words = draw.choices("abcdefgh"[:draw.choice([1, 2, 3, 8])], k=draw.choice([1, 11, 12, 13, 50, 120]))
        cycle = draw.randrange(1, 15)
        if draw.random() < 0.5:
            words = [words[i] if i < 5 else words[5 + (i - 5) % cycle] if 5 + cycle < len(words) else w for i, w in enumerate(words)]
        texts.append(draw.choice(["", " \n", "\t"]) + draw.choice([" ", "  "]).join(words))
    texts.append("\u00a0 " * 3 + "été " * 40)
    rows = runs.find_runs(documents(spark, texts)).select("text", "runs", "collapsed").collect()
    assert len(rows) == len(texts) + 3
    for row in rows:
        words = [w.decode() for w in (row["text"] or "").encode().split()]
        want = plain_runs(words, 12)
        assert [tuple(r) for r in row["runs"]] == want
        repeated = {i for start, length, period in want for i in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_a_long_text_of_one_word_is_one_run(spark):
    row = queries.run_summary(documents(spark, ["ja " * 30_000])).where("doc_id = 0").first()
    assert (row["n_runs"], row["start"], row["length"], row["period"], row["exponent_milli"]) == (1, 0, 30_000, 1, 30_000_000)
    empty = queries.run_summary(documents(spark, ["a"]).where("false"))
    assert empty.count() == 0


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def plain_alignment(text, levels, letters, pieces):
    """Groups and links of one text by comparing byte ranges of all tokens."""
    left = [(i, bytes(letters[c] for c in levels.id_to_token(i))) for i in levels.encode(f" {text}", add_special_tokens=False).ids]
    right = [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode())
             for i in pieces.encode(text)]
    if not text or b"".join(t for _, t in right) != f" {text}".encode():
        return "", {}
    spans = []
    for side in (left, right):
        at = 0
        spans.append([(i, at := at + len(t), len(t)) for i, t in side])
    ends = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
    groups = [[",".join(str(i) for i, e, _ in side if low < e <= high) for side in spans] for low, high in zip([0, *ends], ends)]
    links = {}
    for i, e, n in spans[0]:
        for j, f, m in spans[1]:
            if max(e - n, f - m) < min(e, f):
                links[i, j] = links.get((i, j), 0) + 1
    return ";".join("|".join(g) for g in groups), links


def test_alignment_of_odd_texts(spark, vocabularies):
    draw = random.Random(7)
    parts = [" ", "  ", "\n", "\t", "\u00a0", "\x1c", "\u0085", "a", "foo", "Bar", "é", "中文", "😀", "<|endoftext|>", "</s>", "<0x0A>",
             "'s", "123", "!?", "\x00", "ﬁ", "x" * 50, "▁"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(1, 14))) for _ in range(400)]
    both = alignment.Tokenizers.read(*vocabularies)
    aligned = alignment.align_tokens(documents(spark, texts).withColumn("same", F.col("text")), both)
    levels, pieces = Tokenizer.from_file(vocabularies[0]), sentencepiece.SentencePieceProcessor(model_file=vocabularies[1])
    levels.encode_special_tokens = True
    letters = alignment.byte_letters()
    rows = aligned.collect()
    want = [plain_alignment(r["same"] or "", levels, letters, pieces) for r in rows]
    count, best = {}, {}
    for _, links in want:
        for pair, n in links.items():
            count[pair] = count.get(pair, 0) + n
    for (_, right), n in count.items():
        best[right] = max(best.get(right, 0), n)
    for row, (groups, links) in zip(rows, want):
        assert row["groups"] == groups
        assert {(r["left"], r["right"]): r["times"] for r in row["links"]} == links
        assert row["n_links"] == sum(links.values()) and row["n_groups"] == (groups.count(";") + 1 if groups else 0)
    support = alignment.link_support(aligned)
    expected = sorted((sum(n for p, n in links.items() if count[p] == best[p[1]]), sum(n * count[p] for p, n in links.items())) for _, links in want)
    assert sorted((r["n_best"], r["count_sum"]) for r in support.collect()) == expected
    assert alignment.link_support(aligned.where("false")).count() == 0


#: Made up: texts that look like the template, with and without backslashes.
TRICKY = ["</turn>", "<turn user>\nhi\n</turn>\n", "\\</turn> \\\\<turn", "ends with \\", "", "\n", "</tur", "<turn assistant>"]


def conversations(spark):
    draw = random.Random(9)
    rows = []
    for conversation in range(40):
        start = draw.choice(["system", "user"])
        for turn in range(draw.choice([1, 2, 9, 60])):
            role = start if turn == 0 else ("user", "assistant")[turn % 2]
            rows.append((conversation, turn, role, draw.choice(TRICKY) + " word" * draw.choice([0, 3, 30, 400])))
    rows += [(77, None, None, None), (77, 1, "assistant", "same"), (77, 1, "assistant", "same"), (None, 0, "us>er\n", "x"), (None, 1, "assistant", "y")]
    return rows, spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")


def test_windows_say_every_turn_once_within_the_budget(spark, vocabularies):
    rows, table = conversations(spark)
    windows = {}
    for r in chat.training_windows(table.withColumn("window", F.lit("x")), vocabularies[1], budget=300, history=80).collect():
        windows.setdefault(r["conv_id"], []).append(r)
    assert set(windows) == {r[0] for r in rows}
    for conversation, found in windows.items():
        given = sorted([(-1 if t is None else t, r or "", x or "") for c, t, r, x in rows if c == conversation])
        found.sort(key=lambda r: r["window"])
        turns, learned = [], []
        for row in found:
            here = chat.read_turns(row["text"])
            assert row["tokens"] <= 300 or len(here) - row["repeated"] == 1
            if row["repeated"]:
                system = given[0][1] == "system"
                past = here[system:row["repeated"]]
                assert (not system or here[0] == given[0][1:]) and (not past or past == turns[-len(past):])
            turns += here[row["repeated"]:]
            learned += [chat.unescape(row["text"][s["start"]:s["end"]]) for s in row["loss"]]
        assert turns == [g[1:] for g in given]
        assert learned == [x for _, r, x in given if r == "assistant"]
    assert chat.read_back(chat.training_windows(table.where("false"), vocabularies[1])).count() == 0
