"""Even shards of documents whose copies stay together, by best-fit-decreasing bin packing.

Groups of equal texts are packed into small bins of fixed capacity, cell by
cell in parallel. A bin holds at most 1/256 of a shard unless one group is
larger. The bins of a thousand cells at a time are put together again until a
thousand cells are left, so however many documents there are, a few hundred bins
for each shard and at most a thousand half-empty ones remain. Those are packed
in turn into the shards, at the smallest capacity for which the shards suffice.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from math import ceil

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.session import saved

BINS_PER_SHARD = 256
GROUPS_PER_CELL = 50_000
CELLS_AT_ONCE = 1_000
ROWS_PER_SLICE = 250_000
GROUP = ["size", "text_crc32", "text_key"]


class CapacityTree:
    """A balanced search tree (treap) of bins by remaining capacity."""

    def __init__(self):
        self.root, self.seed = None, 1

    def _merge(self, a, b):
        if a is None or b is None:
            return a or b
        if a[1] > b[1]:
            a[3] = self._merge(a[3], b)
            return a
        b[2] = self._merge(a, b[2])
        return b

    def _split(self, node, key):
        """The bins below ``key`` and the others; a node is [key, priority, left, right]."""
        if node is None:
            return None, None
        if node[0] < key:
            node[3], rest = self._split(node[3], key)
            return node, rest
        rest, node[2] = self._split(node[2], key)
        return rest, node

    def add(self, room: int, number: int) -> None:
        self.seed = self.seed * 6364136223846793005 + 1442695040888963407 & (1 << 64) - 1
        below, above = self._split(self.root, (room, number))
        self.root = self._merge(self._merge(below, [(room, number), self.seed >> 20, None, None]), above)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Take out the bin with the least room that still holds ``size``: (room, number)."""
        below, above = self._split(self.root, (size, -1))
        if above is None:
            self.root = below
            return None
        parent, node = None, above
        while node[2] is not None:
            parent, node = node, node[2]
        if parent is None:
            above = node[3]
        else:
            parent[2] = node[3]
        self.root = self._merge(below, above)
        return node[0]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[int]:
    """The bin of each item: largest first, each into the tightest bin that holds it.

    An item larger than ``capacity`` gets a bin of its own.
    """
    tree, bins, opened = CapacityTree(), [0] * len(sizes), 0
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        room, number = tree.take_tightest(sizes[i]) or (capacity, opened)
        opened += number == opened
        bins[i] = number
        if room > sizes[i]:
            tree.add(room - sizes[i], number)
    return bins


def fewest_overfull(sizes: Sequence[int], shards: int) -> list[int]:
    """Pack into at most ``shards`` bins at the smallest capacity that best fit manages."""
    low = max([1, ceil(sum(sizes) / shards), *sizes])
    high, best = low, None
    while best is None:
        best = best_fit_decreasing(sizes, high)
        if max(best, default=0) >= shards:
            low, high, best = high + 1, high + ceil(high / 64), None
    while low < high:
        middle = (low + high) // 2
        bins = best_fit_decreasing(sizes, middle)
        if max(bins, default=0) < shards:
            best, high = bins, middle
        else:
            low = middle + 1
    return best


def numbered(rows: DataFrame, by: str, order: Iterable[str], name: str) -> DataFrame:
    """``rows`` with gapless numbers from 0 within each ``by``, in column ``name``.

    Rows are numbered in slices, whose offsets come from their counts, so no
    task sorts all rows of one value.
    """
    order = list(order)
    slices = max(1, ceil(rows.count() / ROWS_PER_SLICE)) * 4
    rows = rows.withColumn("slice_", F.pmod(F.xxhash64(*order), F.lit(slices)))
    before = Window.partitionBy(by).orderBy("slice_").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(by, "slice_").agg(F.count("*").alias("rows_")).select(
        by, "slice_", F.coalesce(F.sum("rows_").over(before), F.lit(0)).alias("offset_")
    )
    place = F.row_number().over(Window.partitionBy(by, "slice_").orderBy(*order)) - 1
    return (
        rows.withColumn("place_", place).join(offsets, [by, "slice_"])
        .withColumn(name, (F.col("place_") + F.col("offset_")).cast("long"))
        .drop("slice_", "place_", "offset_")
    )


def with_shards(rows: DataFrame, where: DataFrame) -> DataFrame:
    """``rows`` with the shard of their group's part, from ``where`` (the group, parts, part, shard).

    Fewer groups than shards are cut, so every task can know them. Each row's
    part is thus settled before the join, and a large group's rows meet one
    part each under a key of its own.
    """
    cut = where.filter("parts > 1 and part = 0").select(*GROUP, "parts")
    part = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("parts")), F.lit(0).cast("long"))
    return (
        rows.join(F.broadcast(cut), GROUP, "left").withColumn("part", part).drop("parts")
        .join(where.drop("parts"), [*GROUP, "part"])
    )


def fewer_bins(bins: DataFrame, cells: int, capacity: int, per_cell: int = CELLS_AT_ONCE) -> DataFrame:
    """Put the contents of ``bins`` (cell, bin, bytes) together into bins of larger cells, ``per_cell`` at a time.

    Gives each bin's new place as into_cell and into_bin. A half-empty bin per
    cell is nothing in a small table, but a large one has millions of cells.
    """
    def pack(found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values(["bytes", "cell", "bin"], ignore_index=True)
        return found.assign(into_bin=best_fit_decreasing(found["bytes"].tolist(), capacity))

    return bins.withColumn("into_cell", F.pmod("cell", F.lit(ceil(cells / per_cell))).cast("long")).groupBy("into_cell").applyInPandas(
        pack, "cell long, bin long, bytes long, into_cell long, into_bin long"
    )


def placed_bins(bins: DataFrame, cells: int, capacity: int, shards: int, per_cell: int = CELLS_AT_ONCE) -> DataFrame:
    """The shard of each of ``bins`` (cell, bin, bytes).

    The last packing needs all bins in one place, so they are put together first
    until at most ``per_cell`` cells are left.
    """
    if cells <= per_cell:
        last = bins.orderBy("cell", "bin").toPandas()
        last["shard"] = fewest_overfull(last["bytes"].tolist(), shards)
        return bins.sparkSession.createDataFrame(last[["cell", "bin", "shard"]].astype("int64"), "cell long, bin long, shard int")
    inner = saved(fewer_bins(bins, cells, capacity, per_cell), "shard-bins")
    outer = inner.groupBy(F.col("into_cell").alias("cell"), F.col("into_bin").alias("bin")).agg(F.sum("bytes").alias("bytes"))
    outer = placed_bins(outer, ceil(cells / per_cell), capacity, shards, per_cell)
    return inner.join(outer.toDF("into_cell", "into_bin", "shard"), ["into_cell", "into_bin"]).select("cell", "bin", "shard")


def shard_documents(docs: DataFrame, shards: int = 8, cut_groups: bool = True) -> DataFrame:
    """Put ``docs`` (doc_id, text) into shards of nearly equal bytes.

    Gives per row doc_id, size (UTF-8 bytes plus 1; a null text has none),
    text_crc32, shard and slot (its gapless place in the shard). Equal texts
    share a shard; only a group larger than a whole shard's share is cut, by
    doc_id, into parts of a bin's size. Without ``cut_groups`` it stays whole, and
    its shard is larger than the others. Repeated rows are rows like others. An
    empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = saved(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key"),
    ), "shard-rows")
    total, n_rows = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    share, capacity = ceil(total / shards), max(1, ceil(total / (shards * BINS_PER_SHARD)))
    parts = F.when(F.lit(cut_groups) & (F.col("whole") > share), F.ceil(F.col("whole") / capacity)).otherwise(1).cast("long")
    groups = (
        rows.groupBy(*GROUP).agg(F.sum("size").alias("whole")).withColumn("parts", parts)
        .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
        .select(*GROUP, "parts", "part", F.ceil(F.col("whole") / F.col("parts")).cast("long").alias("bytes"))
    )
    cells = ceil(max(n_rows, 1) / GROUPS_PER_CELL)

    def pack_cell(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values(["bytes", *GROUP, "part"], ignore_index=True)
        return cell.assign(bin=best_fit_decreasing(cell["bytes"].tolist(), capacity))

    binned = saved(
        groups.withColumn("cell", F.pmod(F.xxhash64(*GROUP, "part"), F.lit(cells)))
        .groupBy("cell").applyInPandas(
            pack_cell, "size long, text_crc32 long, text_key long, parts long, part long, bytes long, cell long, bin long"
        ), "shard-bins",
    )
    placed = placed_bins(binned.groupBy("cell", "bin").agg(F.sum("bytes").alias("bytes")), cells, capacity, shards)
    where = binned.join(placed, ["cell", "bin"]).select(*GROUP, "parts", "part", "shard")
    placed_rows = with_shards(rows, where).select("doc_id", "size", "text_crc32", "shard")
    return numbered(saved(placed_rows, "sharded"), "shard", ["doc_id", "size", "text_crc32"], "slot")
