"""The operators of this package applied to the tables of an export folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakescope.llm import (
    decontamination,
    embedding_dedup,
    language_id,
    license_scan,
    minhash_dedup,
    ngram_model,
    packing,
    quality_rules,
    slot_sharding,
    substring_dedup,
    token_alignment,
    toxicity,
)
from lakescope.session import new_run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _remainder(of: int):
    """A document's fold: the CRC-32 of its id, written in decimal, modulo ``of``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def _judged(scores: DataFrame, held_out) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that stand in documents, with their place and edit distance."""
    return decontamination.find_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    return minhash_dedup.near_duplicates(_table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document loses to earlier ones, and a digest of what it keeps."""
    left = substring_dedup.remove_repeats(_table(spark, folder, "documents"))
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores learned from two thirds of the labelled documents."""
    fold = _remainder(3)
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    return _judged(quality_rules.score_quality(docs, quality_rules.fit_rules(docs, labels.where(fold != 1))), fold == 1)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores from a lexicon learned on four fifths of the labelled documents."""
    fold = _remainder(5)
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    return _judged(toxicity.score_toxicity(docs, toxicity.learn_lexicon(docs, labels.where(fold != 0))), fold == 0)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as token pieces in sequences of 1,024, the ids of each piece as a digest."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.digests(packing.pack_documents(_table(spark, folder, "documents"), vocabulary))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in 16 shards of near equal size."""
    rows = slot_sharding.assign_shards(_table(spark, folder, "documents"), new_run_dir(spark, "shard-maps"))
    none = F.lit(None).cast("int").alias("grown_shard")
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", none)


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a trigram model of nine tenths of them."""
    fold, docs = _remainder(10), _table(spark, folder, "documents")
    model = ngram_model.train(docs.where(fold != 0))
    return ngram_model.score_texts(docs, model).select(
        "doc_id",
        (fold == 0).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in documents, with the wording differences from the usual notice."""
    return license_scan.find_licenses(_table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary and a SentencePiece model lie to each other in every document."""
    vocabularies = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    rows = token_alignment.align_tokens(_table(spark, folder, "documents"), *vocabularies)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    fold, docs = _remainder(4), _table(spark, folder, "documents")
    found = language_id.predict_languages(docs, language_id.learn_languages(docs.where(fold != 2)))
    return found.select("doc_id", (fold == 2).alias("held_out"), "lang_pred", "score")
