"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns what it keeps of ``docs``;
the last returns the packed pieces.  ``folder`` holds the benchmark table.
Between stages the rows are written as Parquet under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucher.llm import decontaminate, lines, packing, repetition, simhash
from voucher.session import new_work_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, each row judged alone; those without text never do."""
    return repetition.judge_texts(docs).where("kept").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the long lines that many share; those with no text left go.

    Documents without an id keep their lines, and rows that repeat an id count as one.
    """
    cut = lines.drop_shared_lines(docs).where("n_dropped = 0 or length(trim(text)) > 0")
    return cut.withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Of rows that repeat an id one stays, the least by its columns in order.
    Documents without an id can't be told apart and all stay.
    """
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if not repeated.isEmpty():
        least = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct(docs.columns)).alias("row"))
        docs = docs.join(repeated, "doc_id", "left_anti").unionByName(least.select("row.*"))
    groups = simhash.near_duplicates(docs.select("doc_id", "text"), shingle=3, max_bits=3)
    others = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth lies in benchmark passages, without passages of 13 words or more."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    clean = decontaminate.judge(decontaminate.find_benchmark(docs, benchmark)).where("not contaminated")
    cut = decontaminate.cut_passages(clean)
    return cut.withColumn("n_chars", F.when(F.col("n_cut") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in training sequences of 4,096 tokens, for every row, with or without an id."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of the folder ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        kept = new_work_dir(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(kept)
        docs = spark.read.parquet(kept)
    return docs
