"""URL filters: explicit rules, then naive Bayes over segmented words."""

from __future__ import annotations

from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mlweave.llm.common import stored

LETTERS = r"[^\p{L}]+"
LONGEST_WORD = 24
#: Words in a host name that mark a site as unwanted; the classifier learns
#: from such sites which other words go with them.
UNWANTED = ("ads", "adult", "bet", "bets", "betting", "casino", "escort", "gambling", "lottery", "malware", "phishing",
            "pills", "poker", "porn", "scam", "sex", "slots", "spam", "torrent", "viagra", "warez", "xxx")
#: Buckets that words are hashed to; bounds the model at half a megabyte.
BUCKETS = 1 << 16


def url_parts(url: str | Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without `://`."""
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest of `rules` (host, path, verdict) that fits, as (rule, verdict).

    A rule fits its host and all subdomains if the path starts with its path.
    """
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        chosen = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def segment(text: str, known: list[tuple[int, str, int]], total: int) -> list[str]:
    """Most probable split of `text` into words (Viterbi over a unigram model).

    `known` holds (start, word, count) of the words that occur in it; any other
    stretch costs ten times as much with every letter.
    """
    starts: dict[int, list[tuple[str, float]]] = {}
    for start, word, count in known:
        starts.setdefault(start, []).append((word, log(count / total)))
    best = [(0.0, 0)] + [(-np.inf, 0)] * len(text)
    for i in range(len(text)):
        unseen = [(text[i:i + n], log(10 / total) - n * log(10)) for n in range(1, min(LONGEST_WORD, len(text) - i) + 1)]
        for word, score in unseen + starts.get(i, []):
            if (reached := best[i][0] + score) > best[i + len(word)][0]:
                best[i + len(word)] = (reached, i)
    words, end = [], len(text)
    while end:
        start = best[end][1]
        words.append(text[start:end])
        end = start
    return words[::-1]


def host_words(hosts: DataFrame, texts: DataFrame) -> DataFrame:
    """`host` and its `words` for distinct `hosts`, run-together names split.

    Word frequencies come from all `texts` (column `text`).  They are joined
    with the stretches of the names, so the dictionary never has to fit in one
    place.
    """
    counts = (texts.select(F.explode(F.split(F.lower("text"), LETTERS)).alias("word"))
              .where(F.length("word").between(2, LONGEST_WORD)).groupBy("word").agg(F.count("*").alias("n")))
    counts = stored(counts)
    total = counts.agg(F.sum("n")).first()[0] or 1
    pieces = hosts.select("host", F.posexplode(F.split("host", LETTERS)).alias("at", "name")).where("name <> ''")
    names = pieces.select("name").distinct()
    stretches = (names.withColumn("start", F.explode(F.sequence(F.lit(0), F.length("name") - 1)))
                 .withColumn("n", F.explode(F.sequence(F.lit(2), F.lit(LONGEST_WORD))))
                 .where("start + n <= length(name)")
                 .select("name", "start", F.expr("substring(name, start + 1, n)").alias("word")))
    known = (stretches.join(counts, "word").groupBy("name")
             .agg(F.collect_list(F.struct("start", "word", "n")).alias("known")))

    @F.pandas_udf("array<string>")
    def split(name: pd.Series, known: pd.Series) -> pd.Series:
        return pd.Series([segment(t, [(k["start"], k["word"], k["n"]) for k in ([] if found is None else found)], total)
                          for t, found in zip(name, known)])

    words = names.join(known, "name", "left").select("name", split("name", "known").alias("words"))
    return (pieces.join(words, "name").groupBy("host")
            .agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("at", "words"))), lambda p: p["words"])).alias("words")))


def fit_word_scores(tokens: DataFrame) -> np.ndarray:
    """Multinomial naive Bayes over `tokens` (unwanted boolean, buckets
    array<long>): per bucket the log odds of an unwanted site against another,
    both kinds taken as equally likely.  Counts are smoothed by a tenth over
    the buckets in use; a bucket that was never seen says nothing."""
    counts = (tokens.select("unwanted", F.explode("buckets").alias("bucket"))
              .groupBy("unwanted", "bucket").count().toPandas())
    seen = np.zeros((2, BUCKETS))
    seen[counts["unwanted"].to_numpy(int), counts["bucket"].to_numpy(int)] += counts["count"].to_numpy()
    seen[:, seen.any(axis=0)] += 0.1
    if not seen.any():
        return seen[0]
    rate = np.log(np.where(seen > 0, seen, 1) / seen.sum(axis=1, keepdims=True))
    return np.where(seen[0] > 0, rate[1] - rate[0], 0.0)


def judge_urls(pages: DataFrame, texts: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """One row per page (`page_id`, `url`): `host`, `path`, the longest fitting
    `rule` (null if none fits), `verdict` (`allow` or `block`: the rule's, else
    the classifier's) and `odds` (log odds of an unwanted site).

    The classifier learns from all pages: those whose segmented host holds one
    of the UNWANTED words against the rest.  Urls without a host are allowed
    unless their words say otherwise.
    """
    host, path = url_parts("url")
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    words = stored(host_words(parts.select("host").distinct(), texts))
    words = words.withColumn("unwanted", F.arrays_overlap("words", F.array(*map(F.lit, UNWANTED))))
    bucket = lambda side: lambda word: F.pmod(F.xxhash64(F.lit(side), word), F.lit(BUCKETS))
    in_path = F.filter(F.split(F.lower("path"), LETTERS), lambda w: w != "")
    tokens = parts.join(words, "host", "left").select(
        "page_id", "host", "path", F.coalesce("unwanted", F.lit(False)).alias("unwanted"),
        F.concat(F.transform(F.coalesce("words", F.array().cast("array<string>")), bucket("host")),
                 F.transform(in_path, bucket("path"))).alias("buckets"))
    odds = fit_word_scores(tokens)

    @F.pandas_udf("double")
    def score(buckets: pd.Series) -> pd.Series:
        return pd.Series([float(odds[np.asarray(b, dtype=int)].sum()) for b in buckets])

    judged = tokens.select("page_id", "host", "path", longest_rule(F.col("host"), F.col("path"), rules).alias("r"),
                           score("buckets").alias("odds"))
    own = F.when(F.col("odds") > 0, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "r.rule", F.coalesce("r.verdict", own).alias("verdict"), "odds")
