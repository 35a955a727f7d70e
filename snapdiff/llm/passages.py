"""Repeated passages, found by sorting suffixes.

Sorting every suffix of a corpus isn't needed to find the strings of ``length``
bytes that occur twice. In each such string the 8 bytes with the lowest hash
mark an anchor, and two equal strings have it at the same place. So only the
suffixes at anchors, about one in ``length / 2`` bytes, are compared, along
with the bytes before them read backwards. Equal strings agree on at least
half their length after or before the anchor; anchors alone in both are
dropped first, by hash. Anchors whose whole surroundings are equal, as in long
copies and endless repetition, are found repeated by that, and only one of them
is sorted along with the rest.

Sampled splitters then deal the suffixes out by their first bytes. Each task
sorts its own with multikey quicksort and compares neighbours. Suffixes that
start alike never straddle a splitter, so none has a partner elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.llm.pieces import by_piece
from snapdiff.llm.words import BYTES, U64, mix, numbers, parts
from snapdiff.session import saved

GRAM = 8
PLACE = U64((1 << 26) - 1)
PER_BUCKET = 20_000
TEXT = ["text_a", "text_b"]


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each position on, by doubling."""
    hashes, size = BYTES[data], 1
    factors = numbers(1 << 41, 64)
    while 2 * size <= length:
        hashes = hashes[:-size] * factors[size.bit_length()] + hashes[size:]
        size *= 2
    if size < length:
        rest = length - size
        hashes = hashes[:-rest] * factors[0] + hashes[rest:]
    return mix(hashes)


def anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Where the lowest-hashed 8 bytes of some string of ``length`` bytes start; of equal ones the first."""
    if len(data) < length:
        return np.empty(0, "i8")
    lowest = window_hashes(data, GRAM) & ~PLACE
    lowest |= np.arange(len(lowest), dtype=U64) & PLACE
    size, width = 1, length - GRAM + 1
    while 2 * size <= width:
        lowest = np.minimum(lowest[:-size], lowest[size:])
        size *= 2
    if size < width:
        lowest = np.minimum(lowest[:size - width], lowest[width - size:])
    start = np.arange(len(lowest))
    return np.unique(start + ((lowest - start.astype(U64)) & PLACE).astype("i8"))


def leading(data: np.ndarray, at: np.ndarray, step: int) -> np.ndarray:
    """Eight bytes from ``at`` on, forwards or backwards, as a number that sorts like them."""
    total = np.zeros(len(at), U64)
    for i in range(8):
        total = total << U64(8) | data[at + step * i].astype(U64)
    return (total ^ U64(1 << 63)).view("i8")


def surroundings(hashes: np.ndarray, at: np.ndarray, size: int, length: int) -> np.ndarray:
    """A hash of all bytes that a string of ``length`` bytes with an anchor ``at`` can hold, in a text of ``size``.

    Puts together ``hashes`` of half a length from five places, moved inwards at the text's ends.
    """
    half = length // 2
    total = (np.minimum(at, length - GRAM) << 32 | np.minimum(size - at, length)).astype(U64)
    for place in (GRAM - length, -half, 0, half, length - half):
        total = mix(total + hashes[np.clip(at + place, 0, size - half)])
    return total


def anchor_table(texts: DataFrame, length: int) -> DataFrame:
    """Each anchor of ``texts`` (text_a, text_b, content), for each side with half a ``length`` of bytes.

    Gives the side (0: from the anchor on, 1: backwards from it), a hash of
    those bytes, one of everything around the anchor, and the side's first eight bytes.
    """
    half = length // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [batch.column(i).to_numpy() for i in (0, 1)]
            found: list[tuple] = []
            for row, content in enumerate(batch.column(2)):
                data = np.frombuffer(content.as_buffer(), "u1") if len(content.as_buffer()) >= length else ()
                if not len(data):
                    continue
                at, hashes = anchors(data, length), window_hashes(data, half)
                around = surroundings(hashes, at, len(data), length).view("i8")
                for side, inside in ((0, at + half <= len(data)), (1, at >= half)):
                    held = at[inside]
                    first = held if side == 0 else held - half
                    lead = leading(data, held - side, 1 - 2 * side)
                    found.append((np.full(len(held), row), held, np.full(len(held), side), hashes[first].view("i8"), around[inside], lead))
            if found:
                row, *rest = (np.concatenate(x) for x in zip(*found))
                names = [*TEXT, "at", "side", "half", "around", "lead"]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys[0][row], keys[1][row], *rest)], names)

    return texts.mapInArrow(run, "text_a long, text_b long, at long, side long, half long, around long, lead long")


def padded(strings: Sequence[bytes] | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of each string as a row that zeros fill up, and the strings' sizes."""
    column = strings if isinstance(strings, pa.Array) else pa.array(strings, pa.binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, "i4")[column.offset:column.offset + len(column) + 1]
    sizes = np.diff(offsets)
    table = np.zeros((len(sizes), max(1, -(-int(sizes.max(initial=0)) // 8)) * 8), "u1")
    table[np.arange(table.shape[1]) < sizes[:, None]] = np.frombuffer(data or b"", "u1")[offsets[0]:offsets[-1]]
    return table, sizes


def multikey_quicksort(strings: Sequence[bytes] | pa.Array) -> np.ndarray:
    """The order of ``strings``: split by eight bytes at a time, equal ones going on with the next eight."""
    table, sizes = padded(strings)
    # Strings that differ in zeros at the end alone stay in the order of their sizes.
    order = np.argsort(sizes, kind="stable")
    group, rest = np.zeros(len(order), "i8"), np.arange(len(order))
    for column in table.view(">u8").T:
        if not len(rest):
            break
        own, lead = group[rest], column[order[rest]].astype(U64)
        by = np.lexsort((lead, own))
        order[rest], lead = order[rest][by], lead[by]
        first = np.flatnonzero(np.append(True, (own[1:] != own[:-1]) | (lead[1:] != lead[:-1])))
        members = np.diff(np.append(first, len(rest)))
        group[rest] = np.repeat(rest[first], members)
        rest = rest[np.repeat(members > 1, members)]
    return order


class Neighbours:
    """Strings in sorted order, with how many bytes each shares with the next."""

    def __init__(self, strings: pa.Array):
        self.order = order = multikey_quicksort(strings)
        table, sizes = padded(strings)
        self.shared = np.minimum(sizes[order[:-1]], sizes[order[1:]])
        for i in range(0, len(self.shared), 4096):
            near = table[order[i:i + 4097]]
            unlike = near[:-1] != near[1:]
            ends = np.where(unlike.any(axis=1), unlike.argmax(axis=1), table.shape[1])
            self.shared[i:i + 4096] = np.minimum(self.shared[i:i + 4096], ends)
        self.rank = np.empty(len(order), "i8")
        self.rank[order] = np.arange(len(order))
        self.best = np.maximum(np.append(-1, self.shared), np.append(self.shared, -1))[self.rank]

    def groups(self, size: int) -> np.ndarray:
        """For each rank a number that strings with the same first ``size`` bytes share."""
        return np.append(0, np.cumsum(self.shared < size))

    def farthest(self, other: Neighbours, length: int) -> np.ndarray:
        """For each string the most bytes shared here with one that shares ``length`` in all, counting ``other``; else 0."""
        most = np.zeros(len(self.rank), "i8")
        able = (self.best + other.best >= length)[self.order]
        for size in range(int(self.shared.max(initial=0)), 0, -1):
            # Only groups that grow at this size hold strings that share just so much.
            joined = np.flatnonzero(self.shared == size)
            if not len(joined):
                continue
            group = self.groups(size)
            grown = np.zeros(group[-1] + 1, bool)
            grown[group[joined]] = True
            ranks = np.flatnonzero(grown[group] & able)
            some = self.order[ranks]
            left = most[some] == 0
            if left.any():
                both = group[ranks] * len(most) + other.groups(length - size)[other.rank[some]]
                ordered = np.sort(both)
                twice = ordered[1:][ordered[1:] == ordered[:-1]]
                if len(twice):
                    own = both[left]
                    most[some[left][twice[np.searchsorted(twice[:-1], own)] == own]] = size
        return most


def repeated_spans(length: int):
    """For the suffixes of a bucket, the spans around their anchors that occur elsewhere."""

    def work(rows: pa.Table) -> tuple[np.ndarray, ...]:
        after, before = (Neighbours(rows.column(x).combine_chunks()) for x in ("after", "before"))
        reach, back = after.farthest(before, length), before.farthest(after, length)
        found = np.flatnonzero(reach)
        at = rows.column("at").to_numpy()[found]
        return *(rows.column(x).to_numpy()[found] for x in TEXT), at - back[found], at + reach[found]

    return work


def cut_contexts(rows: DataFrame, splitters: list[int], length: int) -> DataFrame:
    """The bytes after and before each of a text's ``found`` anchors, with the bucket that they sort into."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _ in parts(batch.column(2), 1 << 20):
                own = batch.slice(first, len(_))
                out = []
                for a, b, text, found in zip(*(c.to_pylist() for c in own.columns)):
                    for x in found:
                        at, side = x["at"], x["side"]
                        bucket = 2 * int(np.searchsorted(splitters, x["lead"], "right")) + side
                        before = text[max(0, at - length + GRAM):at][::-1]
                        out.append((bucket, a, b, at, side, text[at:at + length], before))
                names = ["piece", *TEXT, "at", "side", "after", "before"]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], names)

    return rows.mapInArrow(run, "piece long, text_a long, text_b long, at long, side long, after binary, before binary")


def drop_repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """``docs`` (doc_id, text) without the bytes of any string of ``length`` bytes that occurs more than once.

    Gives per row doc_id, kept (the remaining UTF-8 bytes, which may end in
    the middle of a character), n_bytes, n_removed and n_spans, the number of
    separate runs removed. All copies of a passage go, overlapping ones and
    those within one text too. A null text counts as empty; of rows that share
    a text of at least ``length`` bytes nothing remains. Rows without a doc_id
    are rows like others.
    """
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(content).alias("text_a"),
        F.xxhash64(F.lit(1), content).alias("text_b"), content.alias("content"),
    )
    long_texts = docs.filter(F.octet_length("content") >= length)
    same, equal = Window.partitionBy("side", "half"), Window.partitionBy("side", "half", "around")
    repeated = saved(
        anchor_table(long_texts.select(*TEXT, "content"), length).distinct()
        .withColumn("times", F.count("*").over(same)).filter("times > 1")
        .withColumn("copies", F.count("*").over(equal)).withColumn("copy", F.row_number().over(equal.orderBy(*TEXT, "at")))
        .select(*TEXT, "at", "side", "lead", (F.col("copies") > 1).alias("copied"), F.expr("copy = 1 and copies < times").alias("sorted")),
        "anchors",
    )
    found = repeated.filter("sorted")
    size = found.count()
    buckets = ceil(size / PER_BUCKET)
    sample = found.orderBy(F.xxhash64(*TEXT, "at")).limit(100 * buckets if buckets < 1000 else 100_000).select("lead")
    leads = np.sort(sample.toPandas()["lead"].to_numpy("i8"))
    splitters = np.unique(leads[np.arange(1, buckets) * len(leads) // max(1, buckets)]).tolist()
    owners = long_texts.groupBy(*TEXT).agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    by_text = found.groupBy(*TEXT).agg(F.collect_list(F.struct("at", "side", "lead")).alias("found"))
    owned = by_text.join(owners, TEXT).select(*(F.col(x).alias(f"own_{x}") for x in [*TEXT, "doc_id"]), "found")
    texts = long_texts.join(owned, [F.col(x).eqNullSafe(F.col(f"own_{x}")) for x in [*TEXT, "doc_id"]])
    copied = repeated.filter("copied").select(
        *TEXT, F.greatest(F.col("at") - (length - GRAM), F.lit(0)).alias("start"), (F.col("at") + length).alias("end")
    )
    spans = by_piece(
        cut_contexts(texts.select(*TEXT, "content", "found"), splitters, length), repeated_spans(length), [*TEXT, "start", "end"]
    ).union(copied).groupBy(*TEXT).agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.lit((1 << 62)).alias("end")))
    removed = owners.join(spans, TEXT, "left").select(
        *TEXT, F.when(F.col("copies") > 1, whole).otherwise(F.col("spans")).alias("spans")
    ).filter("spans is not null")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for content, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                kept, end, runs = [], 0, 0
                for start, stop in sorted((x["start"], min(x["end"], len(content))) for x in spans or ()):
                    if start > end or not runs:
                        kept.append(content[end:start])
                        runs += 1
                    end = max(end, stop)
                kept = b"".join([*kept, content[end:]])
                out.append((kept, len(content), len(content) - len(kept), runs))
            kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, kind) for x, kind in zip(zip(*out), kinds))],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    return docs.join(removed, TEXT, "left").select("doc_id", "content", "spans").mapInArrow(
        cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    )
