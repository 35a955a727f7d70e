"""Merging the edits that two systems made independently to the same table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.operators.diff import prepare

BASE, FIRST, SECOND = 1, 2, 4


def three_way_merge(
    base: DataFrame, first: DataFrame, second: DataFrame, keys: Sequence[str], conflicts: str = "conflicts", separator: str = "::"
) -> DataFrame:
    """``base`` with the edits of both its versions, one row per key, and where they contradict each other.

    Each value that one version changed, or both alike, is taken. Where both
    changed it differently the base value stays, and the column ``conflicts``
    names it. Rows that one version added are taken over; of a row added by both,
    the base values count as null. Rows that one version dropped go, unless the
    other changed them: then they stay as changed, with the conflict
    ``deleted``. A key with several distinct rows in any of the three has null
    values and the conflict ``repeated_key``. Without conflict the column is
    empty. Keys and values compare as in a diff, and repeated rows count once.
    """
    cmp, other = prepare(base, first, keys), prepare(base, second, keys)
    if conflicts in cmp.columns:
        raise ValueError(f"the tables already have a column {conflicts}; name another one for the conflicts")
    sides = ((cmp.left, BASE), (cmp.right, FIRST), (other.right, SECOND))
    tagged = [rows.withColumn("tag", F.lit(tag)) for rows, tag in sides]
    rows = tagged[0].unionByName(tagged[1]).unionByName(tagged[2]).groupBy(*cmp.positional).agg(F.bit_or("tag").alias("tags"))

    def held(tag: int):
        return F.col("tags").bitwiseAND(tag) != 0

    values = F.struct(F.lit(True).alias("here"), *[f"c{i}" for i in cmp.value_positions])
    by_key = rows.groupBy(*[f"c{i}" for i in cmp.key_positions]).agg(
        *[F.count(F.when(held(tag), 1)).alias(f"n{tag}") for _, tag in sides],
        *[F.max(F.when(held(tag), values)).alias(f"v{tag}") for _, tag in sides],
        *[F.count(F.when(held(tag) != held(BASE), 1)).alias(f"edits{tag}") for tag in (FIRST, SECOND)],
    )
    no_first, no_second = F.col(f"n{FIRST}") == 0, F.col(f"n{SECOND}") == 0
    gone = no_first & (no_second | (F.col(f"edits{SECOND}") == 0)) | no_second & (F.col(f"edits{FIRST}") == 0)
    repeated = F.greatest(*[f"n{tag}" for _, tag in sides]) > 1

    merged, clashes = [], []
    for i in cmp.value_positions:
        old, a, b = (F.col(f"v{tag}.c{i}") for _, tag in sides)
        clash = ~(a.eqNullSafe(old) | b.eqNullSafe(old) | a.eqNullSafe(b))
        both = F.when(clash, old).when(a.eqNullSafe(old), b).otherwise(a)
        merged.append(F.when(~repeated, F.when(no_first, b).when(no_second, a).otherwise(both)).alias(f"c{i}"))
        clashes.append(F.when(clash, F.lit(cmp.columns[i])))
    dropped = F.when(F.col(f"n{BASE}") > 0, F.lit("deleted")).otherwise(F.lit(""))
    told = F.when(repeated, F.lit("repeated_key")).when(no_first | no_second, dropped).otherwise(F.concat_ws(separator, *clashes))
    return cmp.named(by_key.where(~gone).select(*[f"c{i}" for i in cmp.key_positions], *merged, told.alias(conflicts)))
