"""Reconciliation of the reference-rate snapshots, whose schema drifted between exports.

The new export reorders the columns and spells ``rate`` as ``Rate``; the
aligned diff matches columns by name ignoring case and restores the old
order before comparing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from snapdiff.jobs.tables import keyed_diff_sql, read_table
from snapdiff.operators.diff import diff

RATE_KEYS = ("base", "quote", "rate_date")


def align_columns(frame: DataFrame, target: Sequence[str]) -> DataFrame:
    """``frame`` with its columns matched to ``target`` by name ignoring case, in ``target`` order.

    Raises ``ValueError`` if a target column has no match or several.
    """
    by_lower: dict[str, list[str]] = {}
    for c in frame.columns:
        by_lower.setdefault(c.lower(), []).append(c)
    picked = []
    for name in target:
        found = by_lower.get(name.lower(), [])
        if len(found) != 1:
            raise ValueError(f"column {name!r} matches {len(found)} columns ignoring case")
        picked.append(frame[found[0]].alias(name))
    return frame.select(*picked)


def rates_diff_aligned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diff of the rate snapshots after aligning the new schema to the old one."""
    left = read_table(spark, tables_dir, "rates_old")
    right = align_columns(read_table(spark, tables_dir, "rates_new"), left.columns)
    return diff(left, right, RATE_KEYS)


# Reference SQL (DuckDB) for the job above, over views named after the tables.

RATES_DIFF_ALIGNED_SQL = keyed_diff_sql(
    "SELECT base, quote, rate_date, rate, source FROM rates_old",
    "SELECT base, quote, rate_date, Rate AS rate, source FROM rates_new",
    RATE_KEYS,
    ("rate", "source"),
)
