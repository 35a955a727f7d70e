"""Row membership of a fixed snapshot and one whose files arrive as a stream.

Each micro-batch appends its distinct rows to a table and does nothing else,
so its work follows the batch, and no state is kept between batches. The
membership is computed from that table and the fixed snapshot's files when a
result is published. A batch that is repeated after a stop appends rows that
are there already, which changes no membership.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from snapdiff.operators.diff import Comparison, prepare


def arrived_path(work_dir: str) -> str:
    """Where a streaming job keeps the rows that have arrived."""
    return f"{work_dir.rstrip('/')}/arrived_rows"


def start_membership_stream(
    left: DataFrame,
    right_stream: DataFrame,
    work_dir: str,
    keys: Sequence[str] = (),
    *,
    exclude: Sequence[str] = (),
    exclude_patterns: Sequence[str] = (),
    available_now: bool = True,
    refresh_every: int | None = None,
    refresh: Callable[[Comparison], None] | None = None,
) -> tuple[StreamingQuery, Comparison]:
    """Start collecting the rows of ``right_stream``, to be compared with the fixed snapshot ``left``.

    Returns the running query and the comparison it is built on, whose right
    side is the stream; :func:`arrived_so_far` puts the stored rows in its
    place. Progress is kept in ``<work_dir>/progress``. With
    ``refresh_every=k``, ``refresh(cmp)`` runs after every k-th micro-batch, so
    a long-running stream can republish its result while it runs.
    """
    cmp = prepare(left, right_stream, keys, exclude=exclude, exclude_patterns=exclude_patterns)

    def append_rows(batch: DataFrame, batch_id: int) -> None:
        batch.distinct().write.mode("append").parquet(arrived_path(work_dir))
        if refresh is not None and refresh_every and (batch_id + 1) % refresh_every == 0:
            refresh(cmp)

    query = (
        cmp.right.writeStream.foreachBatch(append_rows)
        .option("checkpointLocation", f"{work_dir.rstrip('/')}/progress")
        .trigger(availableNow=available_now)
        .start()
    )
    return query, cmp


def arrived_so_far(spark: SparkSession, work_dir: str, cmp: Comparison) -> Comparison:
    """The comparison of the fixed snapshot with the rows that have arrived until now."""
    try:
        rows = spark.read.schema(cmp.right.schema).parquet(arrived_path(work_dir))
    except Exception as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        rows = spark.createDataFrame([], cmp.right.schema)
    return replace(cmp, right=rows)
