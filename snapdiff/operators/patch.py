"""Rolling a table forward by applying a diff to it, as a merge.

The target is a versioned table (see :mod:`snapdiff.sources.versioned`):
applying a diff writes the next complete version and never changes an
earlier one. A run stopped mid-write leaves an unfinished version that
readers skip, so rerunning gives the same target, and applying the same diff
twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.options import DEFAULT_OPTIONS, DiffOptions
from snapdiff.sources.versioned import latest_version, write_version

_KEEP, _REMOVE, _ADD = 1, 2, 4


def merge_diff(target: DataFrame, diff: DataFrame, columns: Sequence[str], options: DiffOptions = DEFAULT_OPTIONS) -> DataFrame:
    """The distinct target rows after applying ``diff``.

    A target row equal (null-safely) to the left version of a delete or
    change is removed; the right version of every insert or change is added
    once. Runs as one grouping over whole rows, so it needs a single shuffle
    and no join.
    """
    label = F.col(options.diff_type_column)
    keys = [c for c in columns if c in diff.columns]
    values = [c for c in columns if c not in set(keys)]

    def version(prefix_of) -> list:
        return [F.col(c).alias(c) if c in keys else F.col(prefix_of(c)).alias(c) for c in columns]

    removed = diff.where(label.isin(options.delete_label, options.change_label)).select(
        *version(options.left_name), F.lit(_REMOVE).alias("_op")
    )
    added = diff.where(label.isin(options.insert_label, options.change_label)).select(
        *version(options.right_name), F.lit(_ADD).alias("_op")
    )
    if not values:
        removed = diff.where(label == options.delete_label).select(*columns, F.lit(_REMOVE).alias("_op"))
        added = diff.where(label == options.insert_label).select(*columns, F.lit(_ADD).alias("_op"))
    current = target.select(*columns, F.lit(_KEEP).alias("_op"))
    flags = current.unionByName(removed).unionByName(added).groupBy(*columns).agg(F.bit_or("_op").alias("_ops"))
    ops = F.col("_ops")
    keep = (ops.bitwiseAND(_ADD) != 0) | ((ops.bitwiseAND(_KEEP) != 0) & (ops.bitwiseAND(_REMOVE) == 0))
    return flags.where(keep).select(*columns)


def current_target(spark: SparkSession, table: str) -> DataFrame:
    """The latest finished version of a versioned target table."""
    path = latest_version(spark, table)
    if path is None:
        raise FileNotFoundError(f"no finished version under {table}")
    return spark.read.parquet(path)


def apply_diff(spark: SparkSession, table: str, diff: DataFrame, columns: Sequence[str], options: DiffOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Merge ``diff`` into the versioned table at ``table`` and return the new current version."""
    merged = merge_diff(current_target(spark, table), diff, columns, options)
    return spark.read.parquet(write_version(spark, table, merged))
