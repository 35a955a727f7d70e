"""Streaming reconciliation jobs: a snapshot's files arrive as a stream next to a fixed snapshot.

Each job runs a streaming query over the folders until the available files
are processed, then writes its result table as a new version and returns
it. Rerunning with the same work folder resumes from the checkpoint: files
already processed are not read again, and nothing is counted twice.

The diff, membership and upsert jobs store the rows that arrive (see
:mod:`snapdiff.streaming.membership_state`). The work per micro-batch is
proportional to the batch, and the result is rebuilt from them once per run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from snapdiff.operators.diff import BOTH_MASK, LEFT_TAG, MASK, RIGHT_TAG, diff_from_unmatched, membership
from snapdiff.streaming.membership_state import arrived_so_far, start_membership_stream
from snapdiff.sources.versioned import read_current, write_version


def stream_folder(spark: SparkSession, folder: str, schema: T.StructType | None = None, files_per_batch: int = 1) -> DataFrame:
    """Parquet files in ``folder`` as a stream, ``files_per_batch`` files per micro-batch."""
    schema = schema or spark.read.parquet(folder).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def _publish(spark: SparkSession, work_dir: str, result: DataFrame) -> DataFrame:
    table = f"{work_dir.rstrip('/')}/result"
    return spark.read.schema(result.schema).parquet(write_version(spark, table, result))


def _run_membership(
    spark, left_folder, right_folder, work_dir, keys, exclude, files_per_batch, result_of, refresh_every, schemas=(None, None)
):
    """Run the membership stream until the available files are processed, then publish ``result_of``.

    ``result_of(cmp, membership)`` builds the result table from the current
    membership; with ``refresh_every=k`` it is also published after every
    k-th micro-batch.
    """
    reader = spark.read if schemas[0] is None else spark.read.schema(schemas[0])
    left = reader.parquet(left_folder)
    right = stream_folder(spark, right_folder, schemas[1], files_per_batch)

    def refresh(cmp) -> DataFrame:
        now = arrived_so_far(spark, work_dir, cmp)
        return _publish(spark, work_dir, result_of(now, membership(now)))

    query, cmp = start_membership_stream(
        left, right, work_dir, keys, exclude=exclude, refresh_every=refresh_every, refresh=refresh
    )
    query.awaitTermination()
    return refresh(cmp)


def stream_diff(
    spark: SparkSession,
    left_folder: str,
    right_folder: str,
    work_dir: str,
    keys: Sequence[str],
    *,
    exclude: Sequence[str] = (),
    files_per_batch: int = 1,
    refresh_every: int | None = None,
    left_schema: T.StructType | None = None,
    right_schema: T.StructType | None = None,
) -> DataFrame:
    """Keyed diff of the snapshot in ``left_folder`` against the one streaming into ``right_folder``.

    Once the available files are processed, the result equals the batch diff
    of the two snapshots. Schemas are read from the folders unless given (a
    landing folder may start empty).
    """

    def result_of(cmp, m):
        return diff_from_unmatched(cmp, m.where(F.col(MASK) != BOTH_MASK))

    return _run_membership(
        spark, left_folder, right_folder, work_dir, keys, exclude, files_per_batch, result_of, refresh_every,
        (left_schema, right_schema),
    )


def stream_membership(
    spark: SparkSession,
    left_folder: str,
    right_folder: str,
    work_dir: str,
    *,
    files_per_batch: int = 1,
    refresh_every: int | None = None,
    left_schema: T.StructType | None = None,
    right_schema: T.StructType | None = None,
) -> DataFrame:
    """Distinct rows as common (``both``), ``left`` only or ``right`` only while the right snapshot streams in."""

    def result_of(cmp, m):
        side = (
            F.when(F.col(MASK) == BOTH_MASK, F.lit("both"))
            .when(F.col(MASK) == LEFT_TAG, F.lit("left"))
            .otherwise(F.lit("right"))
        )
        return cmp.named(m.withColumn("side", side).drop(MASK))

    return _run_membership(
        spark, left_folder, right_folder, work_dir, (), (), files_per_batch, result_of, refresh_every,
        (left_schema, right_schema),
    )


def stream_upsert(
    spark: SparkSession,
    master_folder: str,
    updates_folder: str,
    work_dir: str,
    keys: Sequence[str],
    *,
    files_per_batch: int = 1,
    refresh_every: int | None = None,
    master_schema: T.StructType | None = None,
    updates_schema: T.StructType | None = None,
    latest_by: str | None = None,
) -> DataFrame:
    """Apply streamed rows as keyed upserts onto a master table.

    A key present in the stream takes the distinct streamed rows of that
    key; keys never streamed keep their (distinct) master rows. With
    ``latest_by``, a streamed key ends with one row: the one highest in that
    column, and of equal ones that with the highest hash.
    """

    def result_of(cmp, m):
        updated = m.where(F.col(MASK).bitwiseAND(RIGHT_TAG) != 0)
        if latest_by is not None:
            fields = [F.col(c) for c in updated.columns]
            order = F.struct(F.col(f"c{cmp.columns.index(latest_by)}"), F.xxhash64(*fields))
            by_key = updated.groupBy(*[F.col(f"c{i}").alias(f"k{i}") for i in cmp.key_positions])
            updated = by_key.agg(F.max_by(F.struct(*fields), order).alias("row")).select("row.*")
        untouched = m.where(F.col(MASK) == LEFT_TAG)
        cond = None
        for i in cmp.key_positions:
            term = untouched[f"c{i}"].eqNullSafe(updated[f"c{i}"])
            cond = term if cond is None else cond & term
        kept = untouched.join(updated, cond, "left_anti")
        return cmp.named(updated.unionByName(kept).drop(MASK))

    return _run_membership(
        spark, master_folder, updates_folder, work_dir, keys, (), files_per_batch, result_of, refresh_every,
        (master_schema, updates_schema),
    )


def start_versioned_aggregate(aggregate: DataFrame, work_dir: str, *, available_now: bool = True) -> StreamingQuery:
    """Run a streaming aggregation, writing its complete result per micro-batch as a new version.

    Spark's state store keeps the running aggregate exactly once across
    restarts; ``<work_dir>/result`` holds one version per micro-batch.
    """
    table = f"{work_dir.rstrip('/')}/result"

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        write_version(batch.sparkSession, table, batch)

    return (
        aggregate.writeStream.outputMode("complete")
        .foreachBatch(apply_batch)
        .option("checkpointLocation", f"{work_dir.rstrip('/')}/checkpoint")
        .trigger(availableNow=available_now)
        .start()
    )


def stream_control_totals(
    spark: SparkSession,
    folder: str,
    work_dir: str,
    group: str,
    measure: str,
    *,
    files_per_batch: int = 1,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Running row counts and exact sums per group value over a snapshot streaming into ``folder``."""
    stream = stream_folder(spark, folder, schema, files_per_batch)
    totals = stream.groupBy(group).agg(F.count(F.lit(1)).alias("rows"), F.sum(measure).alias(measure))
    query = start_versioned_aggregate(totals, work_dir)
    query.awaitTermination()
    return read_current(spark, f"{work_dir.rstrip('/')}/result", totals.schema)
