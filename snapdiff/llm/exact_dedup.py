"""Exact duplicates: whole texts compared byte by byte in compressed radix tries.

Texts are dealt out by length and content hash. Each input task first merges
its own copies in a trie and passes on one row per distinct text, so a text
that makes up a third of the corpus reaches the next step once per task. There
the rows of a partition arrive in (length, hash) order, and each finished
subtree is written out and dropped. Memory is bounded by a byte budget on one
side and by the texts of a single (length, hash) on the other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.llm.text import small_batches
from snapdiff.llm.words import LOWER

TEXT_ROW = "n_bytes long, digest string, content binary, owner long, copies long"
#: Bytes with A-Z lower-cased. In UTF-8 no other character holds the bytes of A-Z.
LOWER_BYTES = LOWER.tobytes()
ARROW_ROW = pa.schema([
    ("n_bytes", pa.int64()), ("digest", pa.string()), ("content", pa.binary()),
    ("owner", pa.int64()), ("copies", pa.int64()),
])


class Node:
    """The edge that leads here, the edges that lead on by first byte, and the text that ends here."""

    __slots__ = ("copies", "edge", "next", "owner", "value")

    def __init__(self, edge: bytes):
        self.edge, self.next = edge, {}
        self.value, self.owner, self.copies = None, None, 0


def shared_length(a: bytes, b: bytes) -> int:
    """How many leading bytes two strings share, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class RadixTrie:
    """Byte strings with an owner and a number of copies at the node where each ends.

    ``better`` (``min`` or ``max``) decides which of two ids owns a text; a
    null id never wins against another.
    """

    def __init__(self, better: Callable[[int, int], int]):
        self.root, self.better, self.held = Node(b""), better, 0

    def add(self, key: bytes, value, owner: int | None, copies: int) -> None:
        node, at = self.root, 0
        while at < len(key):
            child = node.next.get(key[at])
            if child is None:
                child = node.next[key[at]] = Node(key[at:])
                self.held += len(key) - at
                node = child
                break
            if not key.startswith(child.edge, at):
                shared = shared_length(child.edge, key[at:at + len(child.edge)])
                fork = Node(child.edge[:shared])
                child.edge = child.edge[shared:]
                fork.next[child.edge[0]] = child
                node.next[key[at]] = child = fork
            node, at = child, at + len(child.edge)
        node.value = value
        known = [x for x in (node.owner, owner) if x is not None]
        node.owner = self.better(known) if known else None
        node.copies += copies

    def spill(self, keep: int = 0) -> Iterator[tuple]:
        """Take out subtrees until at most ``keep`` bytes are held, giving (key, value, owner, copies)."""
        path: list[tuple[Node, bytes, Node | None]] = [(self.root, b"", None)]
        while path and (self.held > keep or keep == 0):
            node, key, parent = path[-1]
            if node.copies:
                yield key, node.value, node.owner, node.copies
                node.copies, node.owner, node.value = 0, None, None
            if node.next:
                child = next(iter(node.next.values()))
                path.append((child, key + child.edge, node))
                continue
            path.pop()
            if parent is not None:
                del parent.next[node.edge[0]]
                self.held -= len(node.edge)


def _batches(rows: Iterator[tuple], size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    part, held = [], 0
    for (n_bytes, digest, content), owner, copies in rows:
        part.append((n_bytes, digest, content, owner, copies))
        held += len(content) + 100
        if held >= size:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*part), ARROW_ROW)], schema=ARROW_ROW)
            part, held = [], 0
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*part), ARROW_ROW)], schema=ARROW_ROW)


def merge_copies(better, budget: int):
    """A task that merges equal texts (content, owner), A-Z lower-cased, spilling subtrees beyond ``budget`` bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            trie = RadixTrie(better)
            for batch in batches:
                for content, owner in zip(*(c.to_pylist() for c in batch.columns)):
                    trie.add(content.translate(LOWER_BYTES), None, owner, 1)
                    if trie.held > budget:
                        yield from trie.spill(budget // 2)
            yield from trie.spill()

        yield from _batches(
            ((len(key), sha256(key).hexdigest(), key), owner, copies) for key, _, owner, copies in rows()
        )

    return run


def merge_sorted(better):
    """A task over rows in (length, digest) order that drops each finished subtree at once.

    Gives one row per text, without the text. Two texts of one length and
    SHA-256 digest would be an error, as documents find their owner by those.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished(trie, place):
            texts = list(trie.spill())
            if len(texts) > 1:
                raise ValueError(f"different texts share length and digest {place}")
            return [((*place, b""), owner, copies) for _, _, owner, copies in texts]

        def rows():
            trie, place = RadixTrie(better), None
            for batch in batches:
                for n_bytes, digest, content, owner, copies in zip(*(c.to_pylist() for c in batch.columns)):
                    if (n_bytes, digest) != place:
                        yield from finished(trie, place)
                        place = (n_bytes, digest)
                    trie.add(content, place, owner, copies)
            yield from finished(trie, place)

        yield from _batches(rows())

    return run


def content_of(text: Column) -> Column:
    """The UTF-8 bytes of a text; a null text counts as empty."""
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with A-Z lower-cased; a null text counts as empty."""

    @F.arrow_udf("string")
    def digest(content: pa.Array) -> pa.Array:
        return pa.array([sha256(x.translate(LOWER_BYTES)).hexdigest() for x in content.to_pylist()], pa.string())

    return digest(content_of(text))


def text_owners(docs: DataFrame, keep: str = "smallest", budget: int = 32 << 20) -> DataFrame:
    """One row per distinct text of ``docs`` (doc_id, text): n_bytes, digest, owner, copies.

    ``keep`` says whether the ``smallest`` or the ``largest`` doc_id owns a
    text. ``budget`` bounds the bytes that a task's trie holds.
    """
    small_batches(docs.sparkSession)
    better = {"smallest": min, "largest": max}[keep]
    texts = docs.select(content_of(F.col("text")), F.col("doc_id").cast("long"))
    return (
        texts.mapInArrow(merge_copies(better, budget), TEXT_ROW)
        .repartition("n_bytes", "digest").sortWithinPartitions("n_bytes", "digest")
        .mapInArrow(merge_sorted(better), TEXT_ROW).drop("content")
    )


def exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty. Of each group one row is kept: that of the owner, and where rows
    repeat both id and text, one of them. A null id is kept only if every id
    of its group is null. An empty table gives an empty result.
    """
    rows = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest(F.col("text")).alias("digest"))
        .groupBy("doc_id", "digest").agg(F.count("*").alias("repeats"))
    )
    return (
        rows.join(text_owners(docs, keep), "digest")
        .select("*", F.explode(F.sequence(F.lit(1).cast("long"), "repeats")).alias("copy"))
        .select(
            "doc_id", F.col("owner").alias("keep_id"), F.col("copies").alias("group_size"),
            (F.col("doc_id").eqNullSafe(F.col("owner")) & (F.col("copy") == 1)).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
    )


def drop_exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """The rows of ``docs``, with all their columns, that :func:`exact_duplicates` keeps."""
    kept = exact_duplicates(docs, keep).filter("kept").select("keep_id", "text_sha256")
    rows = docs.select(
        F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), text_digest(F.col("text")).alias("digest")
    )
    copy = F.row_number().over(Window.partitionBy("keep_id", "text_sha256").orderBy(F.lit(0)))
    same = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("digest") == F.col("text_sha256"))
    return rows.join(kept, same).withColumn("copy", copy).filter("copy = 1").select("row.*")
