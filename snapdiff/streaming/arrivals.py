"""Watching two systems that run in parallel: which entries have reached both, and how far apart.

Both exports are read as streams, and either may be ahead. A micro-batch only
adds the earliest times that it holds for its own keys, as one more version of
a table; the result is the earliest of all. So no state is kept between
batches, no row comes too late, and a batch that is repeated after a stop
changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdiff.sources.versioned import finished_versions, write_version
from snapdiff.streaming.jobs import stream_folder

LEFT, RIGHT, LAG = "left_loaded_at", "right_loaded_at", "lag_us"


def _earliest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(F.min(LEFT).alias(LEFT), F.min(RIGHT).alias(RIGHT))


def read_arrivals(spark: SparkSession, work_dir: str, keys: Sequence[str]) -> DataFrame | None:
    """Per key, the earliest time on either side so far and the microseconds between them; None before the first batch."""
    paths = finished_versions(spark, f"{work_dir.rstrip('/')}/arrivals")
    if not paths:
        return None
    gap = F.col(RIGHT) - F.col(LEFT)
    part = {unit: F.extract(F.lit(unit), gap) for unit in ("DAY", "HOUR", "MINUTE", "SECOND")}
    minutes = (part["DAY"].cast("long") * 24 + part["HOUR"]) * 60 + part["MINUTE"]
    lag = minutes * 60_000_000 + (part["SECOND"] * 1_000_000).cast("long")
    return _earliest(spark.read.parquet(*paths), keys).withColumn(LAG, lag.cast("long"))


def stream_arrivals(
    spark: SparkSession,
    left_folder: str,
    right_folder: str,
    work_dir: str,
    keys: Sequence[str],
    loaded_at: str,
    *,
    files_per_batch: int = 1,
    left_schema: T.StructType | None = None,
    right_schema: T.StructType | None = None,
) -> DataFrame:
    """Take in all files that have arrived on either side since the last call, and give the result so far.

    ``loaded_at`` is the column with the time at which a system took in a row.
    Progress is kept in ``<work_dir>/checkpoint``. Null key parts are values
    like others; keys of different whole-number types are widened.
    """
    sides = []
    for folder, schema, here, other in ((left_folder, left_schema, LEFT, RIGHT), (right_folder, right_schema, RIGHT, LEFT)):
        stream = stream_folder(spark, folder, schema, files_per_batch)
        time = F.col(f"`{loaded_at}`")
        sides.append(stream.select(
            *[F.col(f"`{k}`") for k in keys], time.alias(here), F.when(F.lit(False), time).alias(other)
        ))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        write_version(batch.sparkSession, f"{work_dir.rstrip('/')}/arrivals", _earliest(batch, keys))

    query = (
        sides[0].unionByName(sides[1]).writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", f"{work_dir.rstrip('/')}/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return read_arrivals(spark, work_dir, keys)
