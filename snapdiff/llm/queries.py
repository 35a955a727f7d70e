"""The corpus operators applied to the corpus tables; each query takes (spark, sf_dir)."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm.alignment import align_tokens
from snapdiff.llm.exact_dedup import exact_duplicates
from snapdiff.llm.line_dedup import drop_frequent_lines
from snapdiff.llm.mixing import mix_documents
from snapdiff.llm.near_dedup import near_duplicates
from snapdiff.llm.neighbours import nearest_neighbours
from snapdiff.llm.packing import pack_documents
from snapdiff.llm.passages import drop_repeated_passages
from snapdiff.llm.perplexity import quality_rules
from snapdiff.llm.pseudonyms import pseudonymise
from snapdiff.llm.resampling import importance_ranks
from snapdiff.llm.sharding import shard_documents
from snapdiff.llm.toxicity import score_toxicity


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def frequent_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines each document loses because ten or more documents hold them, and a digest of the rest."""
    return drop_frequent_lines(documents(spark, sf_dir), min_docs=10, min_chars=1).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def exact_text_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to, of which the largest doc_id stays."""
    return exact_duplicates(documents(spark, sf_dir), keep="largest")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document's tokens go in training sequences of 4,096 tokens."""
    return pack_documents(documents(spark, sf_dir), capacity=4096, end_id=1)


def even_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes, with equal texts together."""
    return shard_documents(documents(spark, sf_dir), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from two thirds of the labelled ones."""
    return score_toxicity(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet"), threshold=0.7)


def pseudonymised_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its personal data replaced by linked pseudonyms.

    The secret is the session's ``spark.snapdiff.pseudonymSecret``; without it
    each run takes a new one, and pseudonyms are linked within that run only.
    """
    secret = spark.conf.get("spark.snapdiff.pseudonymSecret", None) or secrets.token_hex(32)
    return pseudonymise(documents(spark, sf_dir), secret)


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents a mixture draws that lifts small sources, languages and topics."""
    return mix_documents(documents(spark, sf_dir), keep=0.8, power=0.7)


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of each document under links of at least 0.9 similarity of three-word shingles."""
    return near_duplicates(documents(spark, sf_dir), width=3, percent=90)


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is passages of 400 bytes that occur elsewhere, and a digest of the rest."""
    return drop_repeated_passages(documents(spark, sf_dir), length=400).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def readable_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality figures of each document, and whether it reads like others in its language."""
    return quality_rules(documents(spark, sf_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "perplexity"
    )


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document, and a digest of the groups they form."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return align_tokens(documents(spark, sf_dir)).withColumn("groups_sha256", digest).drop("groups")


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How like the benchmark's texts each document is, and the rank of the tenth that is drawn for it."""
    return importance_ranks(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
