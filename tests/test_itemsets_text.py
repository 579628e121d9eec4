"""Itemsets against brute force, rules against Spark's own, tokens and
hashed counts against a pure-Python MurmurHash3."""

import itertools
import math
import struct

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F

from mlweave.operators import features, itemsets


def brute_force_itemsets(baskets, min_support):
    need = math.ceil(min_support * len(baskets))
    items = sorted({i for b in baskets for i in b})
    found = {}
    for size in range(1, len(items) + 1):
        any_found = False
        for combo in itertools.combinations(items, size):
            freq = sum(1 for b in baskets if set(combo) <= set(b))
            if freq >= need:
                found[combo] = freq
                any_found = True
        if not any_found:
            break
    return found


BASKETS = [["r", "z", "h", "k", "p"], ["z", "y", "x", "w", "v", "u", "t", "s"], ["s", "x", "o", "n", "r"],
           ["x", "z", "y", "m", "t", "s", "q", "e"], ["z"], ["x", "z", "y", "r", "q", "t", "p"]]


def test_frequent_itemsets_and_rules(spark):
    df = spark.createDataFrame([(b,) for b in BASKETS], "items array<string>")
    got = {tuple(r.items): r.freq for r in itemsets.frequent_itemsets(df, 0.2).collect()}
    assert got == brute_force_itemsets(BASKETS, 0.2)
    assert len(got) == 54
    found = itemsets.frequent_itemsets(df, 0.2)
    rules = itemsets.rules_from_itemsets(found, 0.8).collect()
    assert len(rules) == 85 and all(r.confidence == 1.0 for r in rules)
    model = FPGrowth(itemsCol="items", minSupport=0.2, minConfidence=0.8).fit(df)
    theirs = {(tuple(sorted(r.antecedent)), r.consequent[0]) for r in model.associationRules.collect()}
    assert {(tuple(r.antecedent), r.consequent) for r in rules} == theirs


def test_rank_itemsets_ties(spark):
    df = spark.createDataFrame([(["a"], 5), (["b"], 5), (["c"], 3), (["a", "b"], 2)],
                               "items array<string>, freq bigint")
    got = {tuple(r.items): r.rank for r in itemsets.rank_itemsets(df).collect()}
    assert got == {("a",): 1, ("b",): 1, ("c",): 3, ("a", "b"): 4}


def murmur3_32(data: bytes, seed: int = 42) -> int:
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    rounded = len(data) - len(data) % 4
    for i in range(0, rounded, 4):
        k = struct.unpack_from("<I", data, i)[0]
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    k = 0
    tail = data[rounded:]
    if len(tail) >= 3:
        k ^= tail[2] << 16
    if len(tail) >= 2:
        k ^= tail[1] << 8
    if len(tail) >= 1:
        k ^= tail[0]
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_tokenize_edge_cases(spark):
    texts = ["", "   ", "A  b\t", "\tLead", "x y", "Ünïcode TEXT\n", "a\x0bb\x0cc\rd"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(99, None)],
                               "doc_id bigint, text string")
    got = {r.doc_id: r.tokens for r in features.tokenize(df).collect()}
    assert got[0] == [""] and got[1] == []
    assert got[2] == ["a", "", "b"] and got[3] == ["", "lead"]
    assert got[4] == ["x y"] and got[5] == ["ünïcode", "text"]
    assert got[6] == ["a", "b", "c", "d"] and 99 not in got


def test_hashed_counts_match_murmur3(spark):
    docs = spark.createDataFrame([(1, "the cat sat on the mat, naïve café"), (2, "a  b"), (3, "   ")],
                                 "doc_id bigint, text string")
    toks = features.tokenize(docs)
    got = {(r.doc_id, r.bucket): r["count"] for r in features.hashed_counts_long(toks, 10).collect()}
    want = {}
    for r in toks.collect():
        for t in r.tokens:
            b = murmur3_32(t.encode("utf-8")) % 10
            want[(r.doc_id, b)] = want.get((r.doc_id, b), 0.0) + 1.0
    assert got == want


def test_assign_doc_ids_is_dense(spark):
    df = spark.range(0, 5000, 7).select((F.col("id") * 13 + 5).alias("doc_id")).repartition(4)
    got = sorted((r.doc_id, r.seq) for r in features.assign_doc_ids(df).collect())
    assert [s for _, s in got] == list(range(len(got)))
