"""A register of discrepancies over repeated reconciliations: since when each is open, and when it was settled."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.operators.diff import prepare, unmatched
from snapdiff.operators.history import FROM, TO, load_snapshot, read_history


def record_run(
    spark: SparkSession, register: str, left: DataFrame, right: DataFrame, keys: Sequence[str], day: date, exclude: Sequence[str] = ()
) -> None:
    """Enter the keys in which ``left`` and ``right`` differ on ``day`` into the stored ``register``.

    Runs must be recorded in order. Recording the latest one again changes
    nothing, and a run that was stopped leaves the register as it was.
    """
    cmp = prepare(left, right, keys, exclude=exclude)
    rows = unmatched(cmp)
    differing = rows.select(*[rows[f"c{i}"].alias(k) for k, i in zip(cmp.keys, cmp.key_positions)]).distinct()
    load_snapshot(spark, register, differing, day)


def read_register(spark: SparkSession, register: str) -> DataFrame | None:
    """Each key with the runs from opened_on until before settled_on (null: still open) that found it; None before the first run."""
    items = read_history(spark, register)
    return None if items is None else items.select(
        *[items[f"`{c}`"] for c in items.columns if c not in (FROM, TO)], F.col(FROM).alias("opened_on"), F.col(TO).alias("settled_on")
    )
