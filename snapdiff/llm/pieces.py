"""Work on many groups of rows, each held whole by one task."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def by_piece(
    rows: DataFrame, work: Callable[[pa.Table], tuple[np.ndarray, ...]], names: Sequence[str] = ("a", "b")
) -> DataFrame:
    """What ``work`` finds among the rows of each ``piece`` that has several: a column of whole numbers for each name.

    Sorts each partition by piece and holds one piece at a time, so millions of
    small pieces cost no more than a few large ones.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def worked(table: pa.Table) -> Iterator[pa.RecordBatch]:
            piece = table.column("piece").to_numpy()
            cuts = [0, *(np.flatnonzero(piece[1:] != piece[:-1]) + 1).tolist(), len(piece)]
            found = [work(table.slice(a, b - a)) for a, b in zip(cuts, cuts[1:]) if b - a > 1]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*found)], list(names))

        for batch in batches:
            if not batch.num_rows:
                continue
            piece = batch.column("piece").to_numpy()
            if held and held[-1].column("piece")[-1].as_py() == piece[-1]:
                held.append(batch)
                continue
            last = int(np.searchsorted(piece, piece[-1]))
            yield from worked(pa.Table.from_batches([*held, batch.slice(0, last)]))
            held = [batch.slice(last)]
        if held:
            yield from worked(pa.Table.from_batches(held))

    return rows.repartition("piece").sortWithinPartitions("piece").mapInArrow(run, ", ".join(f"{x} long" for x in names))
