"""Nearest neighbours by cosine through multi-index hashing.

A learned rotation turns vectors into binary codes, which are cut into
substrings, each with an index of its own. If two codes differ in at most r
bits, one of m substrings differs in at most r / m, so looking up the values
that close to the query's substrings finds every code within r. Those are
ranked by their original vectors.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PART_BITS = 8
ONES = np.bitwise_count(np.arange(256, dtype="u1"))
FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def learn_rotation(sample: np.ndarray, bits: int, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Centre and projection whose signs lose least: leading components, rotated towards their own signs."""
    centre = sample.mean(axis=0)
    main = np.linalg.svd(sample - centre, full_matrices=False)[2][:bits].T
    low = (sample - centre) @ main
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(low.shape[1],) * 2))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(low.T @ np.where(low @ turn > 0, 1.0, -1.0))
        turn = u @ v
    return centre, main @ turn


class CodeIndex:
    """Binary codes with an index for each of their substrings of eight bits."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = [np.argsort(part, kind="stable") for part in codes.T]
        self.ends = [np.append(0, np.cumsum(np.bincount(part, minlength=256))) for part in codes.T]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """The places of all codes that differ from ``code`` in at most ``radius`` bits."""
        found = np.zeros(len(self.codes), bool)
        near = np.flatnonzero(ONES <= radius // len(code))
        for value, order, ends in zip(code, self.order, self.ends):
            for other in near ^ int(value):
                found[order[ends[other]:ends[other + 1]]] = True
        found = np.flatnonzero(found)
        return found[np.bitwise_count(self.codes[found] ^ code).sum(axis=1) <= radius]


def matrix(table: pa.Table, column: str) -> np.ndarray:
    values = table.column(column).combine_chunks()
    return values.flatten().to_numpy().reshape(len(values), -1)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, bits: int = 64, radius: float = 0.485,
    sample: int = 10_000, block: int = 10_000, chunk: int = 5_000,
) -> DataFrame:
    """The ``k`` nearest of ``vectors`` (vec_id, embedding) to each of ``queries``: query_id, rank, vec_id, score.

    The score is the cosine in double precision; ties go to the smaller
    vec_id, and a vector isn't its own neighbour. ``radius`` is the share of
    bits in which a neighbour's code may differ; where fewer than ``k`` are that
    near, it grows until ``k`` are found. The rotation is learnt from the
    ``sample`` vectors with the lowest hash; every vector is indexed, in
    blocks of about ``block`` that meet the queries in chunks of ``chunk``.

    Vectors that are null, zero, hold null or non-finite values or differ in
    length from most take no part. Of rows with one vec_id, the one with the
    smallest vector counts.
    """
    spark = vectors.sparkSession

    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (
            rows.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
            .filter("vec_id is not null").filter(fine & F.exists("vector", lambda x: x != 0))
            .groupBy("vec_id").agg(F.min("vector").alias("vector"))
        )

    vectors, queries = usable(vectors), usable(queries)
    sizes = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    same = F.size("vector") == sizes["size"]
    vectors, queries = vectors.filter(same), queries.filter(same)
    learnt = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vector").toArrow()
    centre, projection = learn_rotation(_unit(matrix(learnt, "vector")), min(bits, sizes["size"]))
    width = projection.shape[1]
    blocks, chunks = ceil(sizes["count"] / block), max(1, ceil(queries.count() / chunk))

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(rows) or not len(asked):
            return FOUND.empty_table()
        ids, own = rows.column("vec_id").to_numpy(), _unit(matrix(rows, "vector"))
        sought, asked_ids = _unit(matrix(asked, "vector")), asked.column("vec_id").to_numpy()
        index = CodeIndex(np.packbits((own - centre) @ projection > 0, axis=1))
        out = []
        for query, vector, code in zip(asked_ids, sought, np.packbits((sought - centre) @ projection > 0, axis=1)):
            reach = int(width * radius)
            near = index.within(code, reach)
            while len(near) <= k and reach < width:
                reach += len(code)
                near = index.within(code, reach)
            near = near[ids[near] != query]
            score = own[near] @ vector
            if len(near) > k:
                best = score >= np.partition(score, -k)[-k] - 1e-12
                near = near[best]
            score = (own[near] * vector).sum(axis=1)
            best = np.lexsort((ids[near], -score))[:k]
            out.append((np.full(len(best), query), ids[near][best], score[best]))
        return pa.Table.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], schema=FOUND)

    def each(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    rows = vectors.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), each(chunks).alias("chunk"))
    asked = queries.select("*", F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(chunks)).cast("int").alias("chunk"), each(blocks).alias("block"))
    found = rows.groupBy("block", "chunk").cogroup(asked.groupBy("block", "chunk")).applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1, scaled first so that neither huge nor tiny values overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
