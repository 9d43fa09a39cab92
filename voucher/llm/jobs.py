"""Corpus jobs over a folder of tables: one function of (spark, folder) each.

The folder holds ``documents`` (doc_id, text, ...), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html) as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucher.llm import (
    decontaminate, html_text, licenses, lines, packing, periodic, ranked, repeats, repetition, sharding, simhash, toxicity, url_filter,
)

SHARDS = 16


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and group of near-duplicates: 3-word shingles, at most 3 differing bits."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle=3, max_bits=3)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document, learnt without the fifth of ids that is held out for evaluation."""
    docs, labels = table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    examples = toxicity.learn_examples(docs, labels.where(~held_out))
    scored = toxicity.score_toxicity(docs, examples, keep_text=False)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "evidence")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states."""
    return licenses.find_licenses(table(spark, folder, "documents")).select("doc_id", "licenses", "license_rules")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4,096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(table(spark, folder, "documents"), tokenizer)
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    return pieces.select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in benchmark passages of 13 words, and of which items."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.judge(decontaminate.find_benchmark(docs, table(spark, folder, "benchmark"), keep_text=False))
    items = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items, "contaminated")


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps without the long lines that five or more documents share."""
    kept = lines.drop_shared_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and the verdict for each document."""
    return repetition.judge_texts(table(spark, folder, "documents").select("doc_id", "text"), keep_text=False)


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard of 16, its place there, and its shard if one more is added."""
    placed = sharding.shard_rows(table(spark, folder, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps without the 400-byte strings that occur twice in the corpus."""
    kept = repeats.drop_repeats(table(spark, folder, "documents"), length=400)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    found = html_text.extract_text(pages, html_text.learn_model(pages), keep_html=False)
    return found.withColumn("n_chars", F.length("text").cast("long"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of words in each document, its longest one, and what stays when they collapse."""
    found = periodic.collapse_runs(docs.select("doc_id", "text"), keep_text=False)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("s"), (-r["period"]).alias("p"))))
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    start, length, period = -F.col("longest.s"), F.col("longest.length"), -F.col("longest.p")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(listed, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that best match each benchmark item."""
    return ranked.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"), limit=20)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block each page by its URL."""
    return url_filter.judge_urls(table(spark, folder, "pages"))
