"""From a raw documents table to packed training sequences.

STAGES names the steps in order. Each takes (spark, docs, folder), where the
folder holds the export's other tables, and returns the documents that go on,
the last one the packed pieces. ``run`` writes every step's result to the
shared checkpoint folder and goes on from there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakescope.llm import decontamination, minhash_dedup, packing, quality_rules, substring_dedup
from lakescope.session import new_run_dir


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the rules learned from the quality labels reject."""
    rules = quality_rules.fit_rules(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality_rules.keep_good(docs, rules)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group of near copies."""
    copies = minhash_dedup.near_duplicates(docs, shingle_words=5).where("NOT kept")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that stand in earlier documents, and drop documents of which nothing is left."""
    carry = tuple(c for c in docs.columns if c not in ("doc_id", "text"))
    left = substring_dedup.remove_repeats(docs, carry=carry).where("n_removed = 0 OR n_removed < n_words")
    if "n_chars" in carry:
        left = left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return left.select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    leaks = decontamination.find_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 1,024 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_documents(docs, vocabulary)


STAGES = [
    ("quality", good_quality),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("benchmark items", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs, out = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
