"""The stages one after another, on made-up documents with one fault each."""

import os
import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(2)
    passage = " ".join(f"item{k}" for k in range(20))
    texts = [" ".join(rng.choice(["the", "river", "house", "and", "green", "walks"]) + str(rng.randrange(900)) for _ in range(80)) for _ in range(4)]
    rows = [
        (1, texts[0], "en", "web", 1),
        (2, texts[0] + " end", "en", "web", 1),  # a near copy of the first
        (3, texts[1] + " " + passage, "en", None, 1),  # holds a benchmark passage
        (4, texts[2] + " password=hunter2222", "en", "web", None),  # made-up secret
        (5, None, "en", "web", 0),
        (6, "12 34", None, "web", 5),
        (7, texts[3], None, None, 1),
    ]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    result = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(result) == [1, 4, 7]
    assert "hunter" not in result[4]["decoded"] and all(r["n_tokens"] == len(r["token_ids"]) > 0 for r in result.values())


def test_near_copies_share_four_fifths_of_their_shingles(spark):
    words = [f"word{k}" for k in range(104)]
    other = words[:52] + ["new"] + words[53:]
    other[20] = "other"  # two words changed: 90 of 110 shingles are shared, 0.82
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(other))], "doc_id long, text string")
    assert [r["doc_id"] for r in corpus_pipeline.without_near_copies(spark, docs, "").collect()] == [1]


def test_stages_keep_the_documents_columns(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf001).dtypes == docs.dtypes
