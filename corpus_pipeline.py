"""From raw documents to packed training sequences.

Toxic documents go, then exact and near copies; a mixture of sources,
languages and topics is drawn from the rest and packed into sequences. Each
stage takes (spark, docs, sf_dir), and its result is stored as Parquet and read
again by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapdiff.llm.exact_dedup import drop_exact_duplicates
from snapdiff.llm.mixing import draw_mixture
from snapdiff.llm.near_dedup import drop_near_duplicates
from snapdiff.llm.packing import pack_documents
from snapdiff.llm.toxicity import drop_toxic
from snapdiff.session import saved


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scoring below 0.7, learnt from the table ``labels``."""
    return drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), threshold=0.7)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the smallest doc_id, of each group of equal texts."""
    return drop_exact_duplicates(docs, keep="smallest")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by 0.8 similarity of five-word shingles."""
    return drop_near_duplicates(docs, width=5, percent=80)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Four fifths of the words, with small sources, languages and topics lifted."""
    return draw_mixture(docs, keep=0.8, power=0.7)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens go in sequences of 4,096."""
    return pack_documents(docs, capacity=4096, end_id=1)


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mixture", mixture),
    ("sequences", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
