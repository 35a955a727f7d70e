"""Where the totals of two snapshots part, and what explains the gap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.operators.diff import LEFT_TAG, MASK, Comparison, copy_counts, unmatched


def balance_breaks(cmp: Comparison, series: Sequence[str], day: str, amount: str) -> DataFrame:
    """The periods in which the running sum of ``amount`` over ``day`` differs between the sides, for each of ``series``.

    Gives the series' columns, broke_on, healed_on (the first day on which the
    sums agree again, null if they never do) and largest_gap, without its sign.
    Distinct rows count. Those found on both sides cancel first, and the rest are
    added up per day, so a series is never longer than its calendar. Null
    amounts count as 0; rows without a day belong to no balance.
    """
    value = F.coalesce(F.col(f"c{cmp.position(amount)}"), F.lit(0))
    own = [f"s{i}" for i in range(len(series))]
    changes = unmatched(cmp).select(
        *[F.col(f"c{cmp.position(name)}").alias(s) for name, s in zip(series, own)],
        F.col(f"c{cmp.position(day)}").alias("day"), F.when(F.col(MASK) == LEFT_TAG, -value).otherwise(value).alias("change"),
    )
    changes = changes.where("day is not null").groupBy(*own, "day").agg(F.sum("change").alias("change")).where("change != 0")
    past = Window.partitionBy(*own).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gaps = changes.withColumn("gap", F.sum("change").over(past))
    # A break ends with the day that heals it, so the breaks before a day are the healed days before it.
    healed = F.when(F.col("gap") == 0, F.lit(1)).otherwise(F.lit(0))
    gaps = gaps.withColumn("number", F.sum(healed).over(past) - healed)
    breaks = gaps.groupBy(*own, "number").agg(
        F.min("day").alias("broke_on"), F.max(F.when(F.col("gap") == 0, F.col("day"))).alias("healed_on"),
        F.max(F.abs("gap")).alias("largest_gap"),
    )
    return breaks.select(*[F.col(s).alias(name) for name, s in zip(series, own)], "broke_on", "healed_on", "largest_gap")


def total_bridge(cmp: Comparison, group: str, amount: str) -> DataFrame:
    """What the gap between both sides' totals per ``group`` consists of: group, cause, row_gap and amount_gap.

    Every row, repeats included, has one cause. Rows found on both sides are
    ``copies``. Others are ``changed`` if their key has rows of its own on the
    other side as well, else ``deleted`` or ``inserted``. Gaps are right minus
    left, and null amounts count as 0. Rows are added up by key, group and side
    before a key's rows meet, so a frequent key stays small.
    """
    keys = [f"c{i}" for i in cmp.key_positions]
    left, right = F.col("left_copies"), F.col("right_copies")
    value = F.coalesce(F.col(f"c{cmp.position(amount)}"), F.lit(0))
    side = F.when((left > 0) & (right > 0), F.lit("copies")).when(left > 0, F.lit("deleted")).otherwise(F.lit("inserted"))
    sums = copy_counts(cmp).groupBy(*keys, F.col(f"c{cmp.position(group)}").alias("of"), side.alias("side")).agg(
        F.sum(right - left).alias("rows"), F.sum(value * (right - left)).alias("amount")
    )
    of_key = Window.partitionBy(*keys)
    both = F.max(F.col("side") == "deleted").over(of_key) & F.max(F.col("side") == "inserted").over(of_key)
    cause = F.when(both & (F.col("side") != "copies"), F.lit("changed")).otherwise(F.col("side"))
    return sums.withColumn("cause", cause).groupBy(F.col("of").alias(group), "cause").agg(
        F.sum("rows").alias("row_gap"), F.sum("amount").alias("amount_gap")
    )
