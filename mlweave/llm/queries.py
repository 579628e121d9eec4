"""Jobs of the corpus operators over the tables in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlweave.llm import alignment, chat, language, leaks, lines, mixing, runs, secrets, sharding, simhash, tokens, urls, vectors


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, next to the size of the
    document, the size of its source and the source's target."""
    mix = mixing.mix_sources(_table(spark, tables_dir, "documents"), weights=(5, 2, 1), most=3)
    key = ["doc_id", "text_hash", "source"]
    taken = mix.pieces.groupBy(*key).agg(F.sum("words").alias("taken"))
    same = lambda left, right, names: [left[c].eqNullSafe(right[c]) for c in names]
    docs = mix.documents.join(mix.sources, same(mix.documents, mix.sources, ["source"])).drop(mix.sources["source"])
    return (docs.join(taken, same(docs, taken, key), "left")
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select(docs["doc_id"], "size", "source_size", "target",
                    F.floor(F.coalesce("taken", F.lit(0)) / F.col("copies")).alias("taken"), docs["source"]))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard of every document, with the document's bytes; shards hold at most
    32 MiB of text."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return sharding.shard_documents(docs).select("doc_id", "shard", F.octet_length("text").cast("long").alias("n_bytes"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: how many of each plain kind, a digest of
    those, and all spans, linked credential parts included."""
    found = secrets.find_secrets(_table(spark, tables_dir, "documents"))
    plain = ("assign", "access", "hex")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = secrets.span_list(F.filter("spans", lambda s: s["kind"].isin(*plain)))
    return found.select("doc_id", *map(count, plain), F.sha2(base, 256).alias("base_sha256"),
                        secrets.span_list(F.col("spans")).alias("spans"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return vectors.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", at_least=0.9)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, verbatim or paraphrased."""
    found = leaks.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "item_id", "share", "first_word")


def redundant_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of documents that repeat an earlier line, up to one word."""
    return lines.repeated_lines(_table(spark, tables_dir, "documents"))


URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every crawled page by its url."""
    pages = _table(spark, tables_dir, "pages")
    return urls.judge_urls(pages, pages.select(F.col("html").alias("text")), URL_RULES)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language with filters learned from the other
    four fifths: documents whose crc32(doc_id) is divisible by 5 are held out."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = language.fit_filters(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_of("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"), shingle=3, reach=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether it overflows a 4096-token window.
    TOKENIZER_DIR names the folder of the vocabulary."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return tokens.count_tokens(_table(spark, tables_dir, "documents").select("doc_id", "text"), model_file)


def run_summary(docs: DataFrame) -> DataFrame:
    """How repetitive each document is: its number of runs, the longest run
    (the earliest, then the one of smallest period, among equals), and digests of
    all runs and of the collapsed text."""
    found = runs.find_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
                        F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", (-F.col("longest.col2")).alias("start"), F.col("longest.length"), (-F.col("longest.col3")).alias("period"),
        F.expr("1000 * longest.length div -longest.col3").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary overlap in every
    document, and how usual those overlaps are in all of them.  TOKENIZER_DIR
    names the folder of both vocabularies."""
    folder = os.environ["TOKENIZER_DIR"]
    both = alignment.Tokenizers.read(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    aligned = alignment.align_tokens(_table(spark, tables_dir, "documents").select("doc_id", "text"), both)
    digest = F.when(F.col("n_left") > 0, F.sha2("groups", 256)).otherwise("")
    return alignment.link_support(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", F.col("n_left").alias("n_a"), F.col("n_right").alias("n_b"), "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def conversation_windows(turns: DataFrame) -> DataFrame:
    """Format conversations as training windows and report, read back from
    them, what each conversation says and learns.  TOKENIZER_DIR names the folder of
    the vocabulary that measures turns."""
    return chat.read_back(chat.training_windows(turns, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
