"""Importance resampling: draw the documents that look most like a target corpus.

Every text is a bag of hashed word n-grams. A bucket's gain says how much more
often the target's texts use it than the documents do, and a document's weight
is the sum over its n-grams. Weights are perturbed by Gumbel noise, so that the
highest scores are a sample drawn without replacement by importance.

Texts are read in batches: a batch is joined into one string, a single search
finds all of its words, and the documents' offsets tell which n-grams would
reach from one document into the next. Those are masked before counting.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.llm.text import small_batches
from snapdiff.llm.words import parts
from snapdiff.session import saved

#: Letters, digits and everything beyond ASCII, after A-Z became a-z.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Stands between texts; no word holds it.
SENTINEL = b"\n"
MOST_CACHED, LONGEST_CACHED = 300_000, 40


class Buckets(dict):
    """The bucket of each feature, remembered for short ones."""

    def __init__(self, count: int):
        self.count = count

    def __missing__(self, feature: bytes) -> int:
        bucket = zlib.crc32(feature) % self.count
        if len(feature) <= LONGEST_CACHED:
            if len(self) >= MOST_CACHED:
                self.clear()
            self[feature] = bucket
        return bucket


@lru_cache(maxsize=1)
def buckets_of(count: int) -> Buckets:
    return Buckets(count)


def features(column: pa.Array, order: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text and the bucket of every run of 1 to ``order`` words, and each text's number of words."""
    texts = [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]
    ends = np.cumsum([len(text) + len(SENTINEL) for text in texts])
    found = list(WORD.finditer(SENTINEL.join(texts).lower()))
    words = [match[0] for match in found]
    text = np.searchsorted(ends, np.fromiter((match.start() for match in found), "i8", len(found)), "right")
    bucket = buckets_of(buckets)
    owners, hashed = [], []
    for n in range(1, order + 1):
        runs = words if n == 1 else map(b" ".join, zip(*(words[i:] for i in range(n))))
        last = max(0, len(words) - n + 1)
        within = text[:last] == text[len(words) - last:]
        hashed.append(np.fromiter(map(bucket.__getitem__, runs), "i8", last)[within])
        owners.append(text[:last][within])
    return np.concatenate(owners), np.concatenate(hashed), np.bincount(text, minlength=len(texts))


def bucket_counts(texts: DataFrame, order: int, buckets: int) -> np.ndarray:
    """How many features of ``texts`` (text) fall in each bucket. Every task sends one row a bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, "i8")
        for batch in batches:
            for _, column in parts(batch.column(0)):
                total += np.bincount(features(column, order, buckets)[1], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    counts = np.zeros(buckets, "i8")
    found = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts[found["bucket"].to_numpy("i8")] = found["n"]
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of how much larger its share is in the target, rounded down.

    Every bucket counts as seen once more on either side.
    """
    size, s_all, t_all = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([
        floor(1000 * log((t + 1) * (s_all + size) / ((s + 1) * (t_all + size))))
        for s, t in zip(corpus.astype("f8").tolist(), target.astype("f8").tolist())
    ], "i8")


def in_order(rows: DataFrame, *order, name: str = "place") -> DataFrame:
    """``rows`` with their place, from 1, in the order of the whole table.

    Rows are dealt by range; each range is numbered by a task of its own and
    starts after the rows of the earlier ranges.
    """
    ranges = saved(rows.repartitionByRange(*order).withColumn("range_", F.spark_partition_id()), "ranges")
    sizes = sorted((r["range_"], r["count"]) for r in ranges.groupBy("range_").count().collect())
    before = np.cumsum([0, *(size for _, size in sizes)]).tolist()
    starts = ranges.sparkSession.createDataFrame(
        [(number, start) for (number, _), start in zip(sizes, before)], "range_ int, before_ long"
    )
    place = F.row_number().over(Window.partitionBy("range_").orderBy(*order))
    return ranges.withColumn(name, place).join(F.broadcast(starts), "range_").withColumn(
        name, F.col(name) + F.col("before_")
    ).drop("range_", "before_")


def importance_ranks(
    docs: DataFrame, target: DataFrame, percent: int = 10, order: int = 1, buckets: int = 10_000,
    min_words: int = 20, seed: int = 2024,
) -> DataFrame:
    """How like ``target`` (text) each of ``docs`` (doc_id, text) is, and which of them are drawn.

    Gives per row doc_id, n_features, weight, score and rank. Of the N
    documents of at least ``min_words`` words, the floor(percent * N / 100)
    with the highest scores are drawn and ranked from 1, ties to the smaller
    doc_id; the others' rank is null. The noise depends on ``seed`` and doc_id
    alone.

    A null or empty text has no features and weight 0. A null doc_id draws its
    noise as an empty one. Repeated rows are rows like others. An empty target
    tells nothing but how rare a bucket is; an empty table gives an empty result.
    """
    small_batches(docs.sparkSession)
    gain = docs.sparkSession.sparkContext.broadcast(gains(
        bucket_counts(docs.select("text"), order, buckets), bucket_counts(target.select("text"), order, buckets)
    ))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, column in parts(batch.column(1)):
                text, bucket, n_words = features(column, order, buckets)
                columns = [
                    batch.column(0).slice(first, len(column)), pa.array(np.bincount(text, minlength=len(column))),
                    pa.array(np.bincount(text, gain.value[bucket], len(column)).astype("i8")), pa.array(n_words),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_features", "weight", "n_words"])

    drawn_by = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn_by.cast("double") + 0.5) / 4294967296.0)))
    scored = saved(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .mapInArrow(weigh, "doc_id long, n_features long, weight long, n_words long")
        .withColumn("score", F.col("weight") + noise).withColumn("eligible", F.col("n_words") >= min_words),
        "weights",
    )
    drawn = scored.filter("eligible").count() * percent // 100
    placed = in_order(scored, F.desc("eligible"), F.desc("score"), F.asc("doc_id"))
    rank = F.when(F.col("place") <= drawn, F.col("place")).cast("long")
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def draw_like(docs: DataFrame, target: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose doc_id :func:`importance_ranks` draws.

    Rows that share a drawn doc_id all stay; rows without one never do.
    """
    drawn = importance_ranks(docs, target, **settings).filter("rank is not null").select("doc_id").distinct()
    return docs.join(drawn, docs["doc_id"].cast("long") == drawn["doc_id"], "left_semi")
