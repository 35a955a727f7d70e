"""A stored history of a table: from when until when each version of a row was valid.

Snapshots are loaded one after the other. Each load writes one new version of
the history table, with the rows valid now and those that ended with this
snapshot. Rows that ended earlier stay in the version that ended them and are
never written again, so a load costs what the table's current size costs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.sources.versioned import finished_versions, write_version

FROM, TO = "valid_from", "valid_to"


def read_history(spark: SparkSession, table: str) -> DataFrame | None:
    """All rows of the history with valid_from and valid_to (null: still valid), or None before the first load."""
    paths = finished_versions(spark, table)
    if not paths:
        return None
    history = spark.read.parquet(paths[-1])
    for path in paths[:-1]:
        history = history.unionByName(spark.read.schema(history.schema).parquet(path).where(F.col(TO).isNotNull()))
    return history


def load_snapshot(spark: SparkSession, table: str, snapshot: DataFrame, day: date) -> None:
    """Bring the history at ``table`` up to the ``snapshot`` taken on ``day``.

    Rows are told apart by all their columns; repeats count once. A row that was
    valid and isn't in the snapshot ends on ``day``; one that comes back later
    gets a new row. Snapshots must be loaded in order. Loading the latest one
    again changes nothing, and neither does a load that was stopped: its version
    is unfinished and never read.
    """
    paths = finished_versions(spark, table)
    columns = snapshot.columns
    rows = snapshot.toDF(*[f"c{i}" for i in range(len(columns))])
    names = rows.columns
    rows = rows.withColumn("since", F.lit(None).cast("date")).withColumn("here", F.lit(True))
    if paths:
        last = spark.read.parquet(paths[-1])
        latest = last.agg(F.max(F.greatest(FROM, TO))).first()[0]
        if latest and latest > day:
            raise ValueError(f"the history already holds the snapshot of {latest}; {day} comes before it")
        valid = last.where(F.col(TO).isNull()).select(*[last[f"`{c}`"] for c in columns], last[FROM])
        rows = rows.unionByName(valid.toDF(*names, "since").withColumn("here", F.lit(False)))
    versions = rows.groupBy(*names).agg(F.min("since").alias("since"), F.max("here").alias("here"))
    write_version(spark, table, versions.select(
        *[F.col(n).alias(c) for n, c in zip(names, columns)], F.coalesce("since", F.lit(day)).alias(FROM),
        F.when(~F.col("here"), F.lit(day)).alias(TO),
    ))
