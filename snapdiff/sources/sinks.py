"""Saving diff tables: capped JSON samples, full JSON exports and partitioned Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdiff.functions.comparable import comparable_form
from snapdiff.options import DEFAULT_OPTIONS, DiffOptions

# JSON output keeps all six fractional digits of timestamps, so values one
# microsecond apart stay different when read back.
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def sample_order(diff: DataFrame, keys: Sequence[str], options: DiffOptions = DEFAULT_OPTIONS) -> list:
    """Total order of diff rows: keys, then label, changed columns and the rest, nulls first.

    Maps, which Spark cannot order, are ordered by their entries sorted by key.
    """
    first = [*keys, options.diff_type_column, options.changed_columns_column]
    rest = [c for c in diff.columns if c not in set(first)]
    types = {f.name: f.dataType for f in diff.schema.fields}
    return [comparable_form(F.col(c), types[c]).asc_nulls_first() for c in first + rest]


def sample_diff(diff: DataFrame, keys: Sequence[str], n: int | None = 100, options: DiffOptions = DEFAULT_OPTIONS) -> DataFrame:
    """The first ``n`` diff rows in :func:`sample_order`; ``None`` keeps every row.

    Sort plus limit runs as a per-task top-n followed by one small merge, so
    the full diff is never sorted or gathered in one place.
    """
    ordered = diff.orderBy(*sample_order(diff, keys, options))
    return ordered if n is None else ordered.limit(n)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write JSON lines; null fields are omitted. Fails if ``path`` exists unless ``mode`` says otherwise."""
    df.write.mode(mode).options(**JSON_OPTIONS).json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines written by :func:`write_json` back with their original schema."""
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(path)


def write_diff_sample(
    diff: DataFrame,
    path: str,
    keys: Sequence[str],
    n: int | None = 100,
    mode: str = "errorifexists",
    options: DiffOptions = DEFAULT_OPTIONS,
) -> None:
    """Save a capped, deterministic sample of a diff as JSON lines under ``path``."""
    write_json(sample_diff(diff, keys, n, options), path, mode)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], mode: str = "errorifexists") -> None:
    """Write Parquet partitioned by ``by``; with ``mode="overwrite"`` the contents are replaced."""
    df.write.mode(mode).partitionBy(*by).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by :func:`write_partitioned`, columns in ``schema`` order."""
    frame = spark.read.option("basePath", path).parquet(path)
    return frame.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
