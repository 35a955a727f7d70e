"""Tables written as immutable versions ``<table>/version=<n>-<attempt>``.

A version is written once and never changed; readers take the finished
version with the highest number. A run stopped mid-write leaves an unfinished
version that readers skip. Nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


#: An empty file that marks a finished version, whether or not the cluster writes markers of its own.
FINISHED = "_FINISHED"


def _versions(spark: SparkSession, table: str) -> list[tuple[int, str, bool]]:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            number = int(name[len("version="):].split("-", 1)[0])
            done = any(fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), m)) for m in (FINISHED, "_SUCCESS"))
            found.append((number, status.getPath().toString(), done))
    return found


def latest_version(spark: SparkSession, table: str) -> str | None:
    """Path of the finished version with the highest number, or ``None``."""
    done = [(n, p) for n, p, ok in _versions(spark, table) if ok]
    return max(done)[1] if done else None


def finished_versions(spark: SparkSession, table: str) -> list[str]:
    """Paths of the finished versions in order, one for each number."""
    return [path for _, path in sorted({n: p for n, p, ok in sorted(_versions(spark, table)) if ok}.items())]


def write_version(spark: SparkSession, table: str, rows: DataFrame) -> str:
    """Write ``rows`` as the next version of ``table``; returns its path."""
    numbers = [n for n, _, _ in _versions(spark, table)]
    number = max(numbers) + 1 if numbers else 0
    path = f"{table.rstrip('/')}/version={number:09d}-{uuid.uuid4().hex[:8]}"
    rows.write.mode("errorifexists").parquet(path)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, FINISHED)
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, False).close()
    return path


def read_current(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The current version of a result table (empty with ``schema`` before the first)."""
    path = latest_version(spark, table)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
