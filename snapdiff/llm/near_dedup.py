"""Near duplicates: a Jaccard join of word shingles with PartEnum signatures.

Two sets of similar size whose Jaccard similarity reaches the threshold differ
in at most k elements. If the domain is cut into more than k parts, some part
holds the same elements in both, and a hash of those is a signature that they
share. Sizes fall into bands with their own k; a set signs for its band and
the next, so every similar pair meets in one band.

Sets that share a signature are compared by parity sketches, whose distance
never exceeds the true one. What remains are small clusters, within which the
sets themselves are compared. Large groups are cut into blocks, and each pair
of blocks is a piece of work of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.llm.components import components, local_components
from snapdiff.llm.pieces import by_piece
from snapdiff.llm.text import small_batches
from snapdiff.llm.words import U64, hashed_words, mix, parts
from snapdiff.session import saved

SKETCH_BITS = 512
SKETCH_BLOCK, SET_BLOCK = 4_000, 1_000


class Shingles:
    """The distinct shingles of several texts: ``hashes``, the text of each in ``text``, and each text's ``sizes``."""

    def __init__(self, column: pa.Array, width: int):
        words, starts = hashed_words(column)
        count = np.diff(starts)
        whole = np.maximum(0, count - width + 1)
        text = np.repeat(np.arange(len(column)), whole)
        first = np.arange(len(text)) + np.repeat(starts[:-1] - (np.cumsum(whole) - whole), whole)
        hashes = np.zeros(len(text), U64)
        for i in range(width):
            hashes = mix(hashes + words[first + i])
        short = np.flatnonzero((count > 0) & (count < width))
        alone = np.zeros(len(short), U64)
        for i in range(width - 1):
            held = count[short] > i
            alone[held] = mix(alone[held] + words[starts[short[held]] + i])
        hashes, text = np.append(hashes, mix(alone + U64(1))), np.append(text, short)
        order = np.lexsort((hashes, text))
        hashes, text = hashes[order], text[order]
        new = np.ones(len(text), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        self.hashes, self.text = hashes[new], text[new]
        self.sizes = np.bincount(self.text, minlength=len(column))

    def folded(self, salt: int) -> np.ndarray:
        """A hash of each whole set."""
        total = np.zeros(len(self.sizes), U64)
        np.add.at(total, self.text, mix(self.hashes + U64(salt)))
        return mix(total + self.sizes.astype(U64))

    def sketches(self) -> list[bytes]:
        """For each set, whether an odd number of its elements falls on each of its bits.

        The bits are a power of two, at least as many as the elements, so
        that sketches of large sets can be told apart as well.
        """
        bits = 1 << np.ceil(np.log2(np.maximum(self.sizes, SKETCH_BITS))).astype("i8")
        ends = np.cumsum(bits)
        place = (self.hashes & (bits - 1).astype(U64)[self.text]).astype("i8") + (ends - bits)[self.text]
        odd = np.packbits((np.bincount(place, minlength=bits.sum()) & 1).astype("u1")).tobytes()
        return [odd[(end - n) // 8:end // 8] for n, end in zip(bits.tolist(), ends.tolist())]


def of_equal_length(sketches: list[bytes]) -> np.ndarray:
    """Sketches as rows of 64-bit numbers, the longer ones folded to the length of the shortest."""
    least = min(map(len, sketches)) // 8
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(x, U64).reshape(-1, least), axis=0) for x in sketches])


def size_bands(largest: int, percent: int) -> np.ndarray:
    """The largest size of each band; similar sets are in one band or in neighbouring ones."""
    ends = [0]
    while ends[-1] < largest:
        ends.append((ends[-1] + 1) * 100 // percent)
    return np.array([*ends, (ends[-1] + 1) * 100 // percent])


def signatures(sets: Shingles, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures with the text of each: similar sets share one.

    A band whose sets differ in at most k elements has n > k parts, of which
    at least n - k agree. So each set may leave out its n - k - 1 emptiest
    parts, which unrelated sets share by chance, as long as parts of equal
    count stay or go together.
    """
    ends, out = size_bands(int(sets.sizes.max(initial=0)), percent), []
    filled = np.flatnonzero(sets.sizes)
    own = np.searchsorted(ends, sets.sizes)
    for step in (0, 1):
        band = own + step
        most = 2 * (100 - percent) * ends[np.minimum(band, len(ends) - 1)] // (100 + percent)
        n = np.where(sets.sizes > 0, most + 1 + most * 35 // 100, 0)
        base = np.cumsum(n) - n
        cell = base[sets.text] + (sets.hashes % n[sets.text].astype(U64)).astype("i8")
        text = np.repeat(np.arange(len(n)), n)
        count = np.bincount(cell, minlength=len(text))
        total = np.zeros(len(text), U64)
        np.add.at(total, cell, mix(sets.hashes))
        ranked = count[np.lexsort((count, text))]
        least = np.zeros(len(n), "i8")
        least[filled] = ranked[(base + n - most - 1)[filled]]
        place = np.arange(len(text)) - base[text]
        kept = count >= least[text]
        out.append((mix(total + mix((band[text] << 32 | place).astype(U64)))[kept], text[kept]))
    return np.concatenate([x for x, _ in out]), np.concatenate([x for _, x in out])


def shingle_table(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit hash of the set (set_a, set_b) and its sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, column in parts(batch.column(1)):
                sets = Shingles(column, width)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(column)), pa.array(sets.sizes), pa.array(sets.folded(1).view("i8")),
                    pa.array(sets.folded(2).view("i8")), pa.array(sets.sketches(), pa.binary()),
                ], ["doc_id", "n_shingles", "set_a", "set_b", "sketch"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, sketch binary")


def signature_table(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The signatures of each distinct set that a task meets, with the set's hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for batch in batches:
            for _, column in parts(batch.column(0)):
                sets = Shingles(column, width)
                known = sets.folded(1)
                new = np.zeros(len(column), bool)
                for i, x in enumerate(known.tolist()):
                    if x not in met:
                        met.add(x)
                        new[i] = True
                found, text = signatures(sets, percent)
                kept = new[text]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[kept].view("i8")), pa.array(known[text[kept]].view("i8"))], ["signature", "set_a"]
                )

    return docs.select("text").mapInArrow(run, "signature long, set_a long")


def in_blocks(members: DataFrame, group: str, size: str, block: int, node: str) -> DataFrame:
    """``members`` with the ``piece`` of work they belong to: each pair of a group's blocks is one."""
    n = F.ceil(F.col(size) / block).cast("int")
    own = F.pmod(F.xxhash64(node), n).cast("int")
    return (
        members.withColumn("own_", own).withColumn("other_", F.explode(F.sequence(F.lit(0), n - 1)))
        .withColumn("piece", F.xxhash64(group, F.least("own_", "other_"), F.greatest("own_", "other_")))
        .drop("own_", "other_")
    )


def stars(node: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked node with one node of its component."""
    root = local_components(len(node), a, b)
    other = np.flatnonzero(root != np.arange(len(node)))
    return node[other], node[root[other]]


def sketch_links(percent: int) -> Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]:
    """Links sets whose sketches allow the similarity."""

    def link(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        node, size = rows.column("node").to_numpy(), rows.column("n_shingles").to_numpy()
        sketch = of_equal_length(rows.column("sketch").to_pylist())
        a, b = [], []
        for i in range(len(node) - 1):
            apart = np.bitwise_count(sketch[i + 1:] ^ sketch[i]).sum(axis=1, dtype="i8")
            near = np.flatnonzero(apart * (100 + percent) <= (100 - percent) * (size[i + 1:] + size[i]))
            a.append(np.full(len(near), i))
            b.append(near + i + 1)
        return stars(node, np.concatenate(a), np.concatenate(b))

    return link


def set_links(width: int, percent: int) -> Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]:
    """Links texts whose sets reach the similarity, by counting the elements they share."""

    def link(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        sets = [(first, Shingles(part, width)) for first, part in parts(rows.column("text").combine_chunks())]
        sizes = np.concatenate([x.sizes for _, x in sets])
        text = np.concatenate([x.text + first for first, x in sets])
        element, n = np.unique(np.concatenate([x.hashes for _, x in sets]), return_inverse=True, return_counts=True)[1:]
        several = n[element] > 1
        element, text = np.unique(element[several], return_inverse=True)[1], text[several]
        shared = np.zeros((rows.num_rows,) * 2, "f4")
        order = np.argsort(element, kind="stable")
        element, text = element[order], text[order]
        for first in range(0, int(element.max(initial=-1)) + 1, 4096):
            low, high = np.searchsorted(element, [first, first + 4096])
            held = np.zeros((rows.num_rows, 4096), "f4")
            held[text[low:high], element[low:high] - first] = 1
            shared += held @ held.T
        a, b = [], []
        for i in range(rows.num_rows - 1):
            both = shared[i, i + 1:].astype("i8")
            near = np.flatnonzero(100 * both >= percent * (sizes[i] + sizes[i + 1:] - both))
            a.append(np.full(len(near), i))
            b.append(near + i + 1)
        a, b = np.concatenate(a), np.concatenate(b)
        return stars(rows.column("node").to_numpy(), a, b)

    return link


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id.

    Two documents link when their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100; ``component_id`` is the
    smallest doc_id that links reach. A-Z count as a-z, and a text of fewer
    words is one shingle. A text without words, or null, links with nothing.
    Rows that repeat a doc_id are one document. A null doc_id gets the
    component of its text, if another document has it.
    """
    small_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    table = saved(shingle_table(docs, width), "shingles")
    same = ["set_a", "set_b"]
    nodes = saved(
        table.filter("n_shingles > 0").groupBy(*same).agg(
            F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")
        ), "distinct-sets",
    )
    by_signature = Window.partitionBy("signature")
    shared = (
        signature_table(docs, width, percent)
        .select(
            "set_a", F.min("set_a").over(by_signature).alias("low"), F.max("set_a").over(by_signature).alias("high"),
            F.count("*").over(by_signature).alias("members"), F.bit_xor("set_a").over(by_signature).alias("all_"),
        )
        .filter("low != high")
        .select("set_a", F.xxhash64("low", "high", "members", "all_").alias("bucket"), "members").distinct()
    )
    met = in_blocks(shared.join(nodes.filter("node is not null"), "set_a"), "bucket", "members", SKETCH_BLOCK, "set_a")
    maybe = components(by_piece(met.select("piece", "node", "n_shingles", "sketch"), sketch_links(percent)))
    clusters = maybe.union(maybe.select("root", "root").distinct())
    sizes = clusters.groupBy("root").agg(F.count("*").alias("members"))
    found = in_blocks(saved(clusters.join(sizes, "root"), "clusters"), "root", "members", SET_BLOCK, "node")
    texts = found.join(docs, found["node"] == docs["doc_id"]).select("piece", "node", "text")
    copies = table.join(nodes.select(*same, "node"), same).filter("doc_id != node").select(
        F.col("doc_id").alias("a"), F.col("node").alias("b")
    )
    roots = components(by_piece(texts, set_links(width, percent)))
    repeated = table.groupBy("doc_id").agg(F.count_distinct(*same).alias("sets")).filter("sets > 1 and doc_id is not null")
    if not repeated.isEmpty():
        roots = components(roots.toDF("a", "b").union(copies))
    return (
        table.join(nodes.select(*same, "node"), same, "left")
        .join(roots, "node", "left")
        .select(
            "doc_id", "n_shingles",
            F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.coalesce("root", "node")).alias("component_id"),
        )
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose doc_id is the smallest of its component."""
    kept = near_duplicates(docs, width, percent).filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = kept.select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].cast("long").eqNullSafe(kept["kept_id"]), "left_semi")
