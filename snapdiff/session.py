"""Where jobs keep intermediate tables: the cluster's shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that write intermediate tables or streaming checkpoints put them
    there, so that every executor sees them and they outlive a lost executor.
    The setting is read from the session. Only where it is unset and the
    session runs in one process (master ``local``) is a new temporary folder
    taken; on a cluster a missing setting is an error.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
            )
        root = tempfile.mkdtemp(prefix="snapdiff-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for one run's output."""
    return f"{checkpoint_root(spark)}/snapdiff/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """``df`` written once as a table in the checkpoint folder and read back.

    Cuts the lineage: what follows reads the table, whose files outlive a lost
    executor, instead of computing ``df`` again.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query that starts in here as soon as the query ends.

    Otherwise they stay until the driver collects its garbage, and jobs of
    several steps fill the disks with what no step reads again.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
