"""What the corpus pipeline removes and keeps, on documents made up for the test."""

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from mlweave.llm.common import stored

LETTERS = {"aa": "abcdefg", "bb": "tuvwxyz"}  # two made-up languages without a common letter


def prose(seed, lang, n=60):
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(LETTERS[lang], k=rng.randint(4, 8))) for _ in range(n))


def test_each_stage_removes_its_own_documents_only(spark, tmp_path):
    item = prose("item", "aa", 30)
    clean = [(i, prose(i, lang), lang, source) for i, (lang, source) in
             enumerate([(lang, source) for lang in LETTERS for source in ("s1", "s2", "s3")] * 20)]
    other = [(1000, "12 34 56 !", None, "s1"), (1001, None, None, "s1"),
             (1002, clean[4][1], "aa", "s2"), (1003, clean[4][1].upper(), "aa", "s3"),
             (1004, f"{prose(7, 'aa', 20)} {item} {prose(8, 'aa', 20)}", "aa", "s1")]
    table = spark.createDataFrame(clean + other, "doc_id long, text string, lang string, source string")
    table.withColumn("n_chars", F.length("text").cast("long")).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, gone = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:3]:
        left = stored(stage(spark, docs, str(tmp_path)))
        assert left.columns == columns
        gone.append({r["doc_id"] for r in docs.join(left, "doc_id", "left_anti").collect()})
        docs = left
    assert gone == [{1000, 1001}, {1002, 1003}, {1004}]

    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    texts = {doc_id: text for doc_id, text, *_ in clean}
    assert all(r["text"] == texts[r["doc_id"]] and r["shard"] is not None for r in mixed)
    words = Counter()
    for r in mixed:
        words[r["source"]] += len(r["text"].split())
    # weights 5, 2 and 1 of 7,200 words; the first source may take 3 times its 2,400
    assert all(abs(words[source] - share * 7200 / 8) <= 180 for source, share in (("s1", 5), ("s2", 2), ("s3", 1)))
