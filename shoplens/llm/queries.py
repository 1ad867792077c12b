"""The operators applied to a folder of tables, one function of ``(spark, data_dir)`` each.

Tables are ``{data_dir}/{name}.parquet``: documents (doc_id, text, lang, source),
pages (page_id, url, html), embeddings (vec_id, embedding) and benchmark
(item_id, text).  Each function returns one row per document, page or vector, with
digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    bpe,
    decontamination,
    hard_negatives,
    html_text,
    languages,
    near_copies,
    quality,
    repeats,
    secrets,
    sharding,
    token_alignment,
    urls,
    vectors,
)

URL_RULES = [
    urls.Rule("org", "/", True),
    urls.Rule("example.org", "/es/", False),
    urls.Rule("example.org", "/en/1", False),
    urls.Rule("com", "/fr/", True),
    urls.Rule("com", "/de/", False),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return urls.judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, data_dir, "pages")
    found = html_text.extract_main_text(pages, html_text.fit_weights(pages))
    return found.select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of eight, its slot there, and its shard once there is a ninth."""
    tree = sharding.balanced_tree(regions=2, racks=2, shards=2)
    placed = sharding.assign_shards(table(spark, data_dir, "documents"), tree, sharding.with_extra_shard(tree, 8))
    return placed.withColumn("law", F.lit("key"))


def is_held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by their id, that language profiles never learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from those that are not held out."""
    docs = table(spark, data_dir, "documents").withColumn("held_out", is_held_out(F.col("doc_id")))
    profiles = languages.fit_languages(docs.where(~F.col("held_out")))
    return languages.identify_languages(docs, profiles).select("doc_id", "held_out", "lang_pred", "score")


def hex_digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: counts of the three base kinds and all positions."""
    found = secrets.find_secrets(table(spark, data_dir, "documents"))
    base = [rule.kind for rule in secrets.BASE_RULES]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in base],
        hex_digest(listed(F.filter("secrets", lambda s: s["kind"].isin(base)))).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded to token ids and decoded again; the vocabulary's folder defaults to TOKENIZER_DIR."""
    definition = bpe.read_vocabulary(spark, vocabulary_path(tokenizer_dir))
    both = bpe.encode_and_decode(F.col("text"), definition)
    decoded = table(spark, data_dir, "documents").select("doc_id", both.alias("t")).select("doc_id", "t.*")
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        hex_digest(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        hex_digest(F.col("decoded")).alias("decoded_sha256"),
    )


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """A file of the tokenizers' folder, on this machine or any storage that Spark reads."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return f"{folder if ':' in folder else f'file://{os.path.abspath(folder)}'}/{name}"


def vocabulary_path(tokenizer_dir: str | None = None) -> str:
    return tokenizer_file("word_bpe_49k.json", tokenizer_dir)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which items."""
    found = decontamination.match_benchmark(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        hex_digest(F.array_join("items", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies; the document with the group's smallest id is kept."""
    found = near_copies.near_copies(table(spark, data_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's number of near-equal ones and its group; the one with the group's smallest id is kept."""
    found = vectors.link_vectors(table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from labelled documents that are not held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = quality.fit_quality(docs, labels.where(~held_out))
    scored = quality.score_quality(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For one embedding in a hundred and each of its five best positives, the five hardest rows of other labels.

    Every seventh label is moved on by one, so that labels and directions disagree in part.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = table(spark, data_dir, "embeddings").withColumn("label", moved)
    return hard_negatives.mine_hard_negatives(rows, F.col("vec_id") % 100 == 0)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur more than once.

    ``text`` is what remains; a letter that a removal cut in two is replaced there by U+FFFD.
    """
    left = repeats.remove_repeats(table(spark, data_dir, "documents"))
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return left.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text.alias("text")
    )


def document_token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a piece vocabulary line up in every document."""
    files = [tokenizer_file(name, tokenizer_dir) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    definitions = token_alignment.read_tokenizers(spark, *files)
    return token_alignment.align_documents(table(spark, data_dir, "documents"), definitions)
