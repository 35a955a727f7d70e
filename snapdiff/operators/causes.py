"""Telling what differences between two snapshots have in common."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.operators.diff import LEFT_TAG, MASK, RIGHT_TAG, Comparison, membership


def difference_drivers(cmp: Comparison, attributes: Mapping[str, Column], separator: str = "::") -> DataFrame:
    """The share of left rows without an equal right row, in every combination of ``attributes``.

    Attributes are expressions over the compared columns' names. For each
    subset of them there is one row per group of distinct left rows:
    ``attributes`` names the subset ('' for the total), then come the group's
    values (null outside the subset), ``rows``, ``unmatched_rows`` and
    ``unmatched_share``. Rows are counted once by all attributes, and only
    those counts are added up for the subsets.
    """
    names = list(attributes)
    left = cmp.named(membership(cmp).where(F.col(MASK).bitwiseAND(LEFT_TAG) != 0))
    counted = left.groupBy(*[attributes[name].alias(f"a{i}") for i, name in enumerate(names)]).agg(
        F.count("*").alias("n"), F.count(F.when(F.col(MASK) == LEFT_TAG, 1)).alias("u")
    )
    places = [f"a{i}" for i in range(len(names))]
    groups = counted.cube(*places).agg(
        F.sum("n").alias("rows"), F.sum("u").alias("unmatched_rows"), *[F.grouping(p).alias(f"all_{p}") for p in places]
    )
    used = [F.when(F.col(f"all_{p}") == 0, F.lit(name)) for p, name in zip(places, names)]
    return groups.where("rows is not null").select(
        F.concat_ws(separator, *used).alias("attributes"), *[F.col(p).alias(name) for p, name in zip(places, names)],
        "rows", "unmatched_rows", (F.col("unmatched_rows") / F.col("rows")).alias("unmatched_share"),
    )


def consistent_recodings(cmp: Comparison, columns: Sequence[str], min_keys: int = 2) -> DataFrame:
    """Values of text ``columns`` that the right side always replaces by one and the same other value.

    Only keys with exactly one distinct row on either side count. Gives
    column_name, left_value, right_value and the number of keys with that left
    value, at least ``min_keys``. Null is a value like others.
    """
    rows = membership(cmp)
    values = F.struct(*[F.col(f"c{cmp.position(name)}").alias(f"v{i}") for i, name in enumerate(columns)])
    of_side = {side: F.col(MASK).bitwiseAND(tag) != 0 for side, tag in (("l", LEFT_TAG), ("r", RIGHT_TAG))}
    keys = rows.groupBy(*[f"c{i}" for i in cmp.key_positions]).agg(
        *[F.count(F.when(here, 1)).alias(f"{side}_rows") for side, here in of_side.items()],
        *[F.max(F.when(here, values)).alias(side) for side, here in of_side.items()],
    ).where("l_rows = 1 and r_rows = 1")
    entries = F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(f"l.v{i}").alias("left_value"), F.struct(F.col(f"r.v{i}").alias("v")).alias("right"))
        for i, name in enumerate(columns)
    ])
    found = keys.select(F.inline(entries)).groupBy("column_name", "left_value").agg(
        F.count("*").alias("keys"), F.min("right").alias("low"), F.max("right").alias("high")
    )
    same = F.col("low").eqNullSafe(F.col("high")) & ~F.col("low.v").eqNullSafe(F.col("left_value"))
    return found.where(same & (F.col("keys") >= min_keys)).select(
        "column_name", "left_value", F.col("low.v").alias("right_value"), "keys"
    )
