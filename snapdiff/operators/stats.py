"""Aggregates over two snapshots and over diff tables.

All of them are grouped aggregations that Spark combines map-side before the
shuffle, so a hot group (one account holding a large share of the rows)
reaches the reducers as a handful of partial rows, not as its raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.comparable import comparable_form, null_aware, same_value
from snapdiff.operators.diff import BOTH_MASK, LEFT_TAG, MASK, RIGHT_TAG, Comparison, membership, unmatched
from snapdiff.options import DEFAULT_OPTIONS, DiffOptions

SIDE = "side"


def tag_sides(left: DataFrame, right: DataFrame, columns: Sequence[str] | None = None, left_name: str = "left", right_name: str = "right") -> DataFrame:
    """Rows of both tables in one frame with a ``side`` column.

    Only ``columns`` (default: the left columns) are kept; the right side is
    matched by name and Spark widens differing types.
    """
    cols = list(columns) if columns is not None else list(left.columns)
    return left.select(*cols, F.lit(left_name).alias(SIDE)).unionByName(
        right.select(*cols, F.lit(right_name).alias(SIDE))
    )


def _key_columns(cmp: Comparison, frame: DataFrame) -> list[Column]:
    return [cmp.output(frame, i).alias(k) for k, i in zip(cmp.keys, cmp.key_positions)]


def key_status(cmp: Comparison, status_column: str = "status") -> DataFrame:
    """One row per key on either side: ``inserted``, ``deleted``, ``same`` or ``changed``.

    A key is ``same`` when the sets of distinct compared rows with that key
    are equal on both sides; copy counts do not matter. Built on the row
    membership, then aggregated per key.
    """
    m = membership(cmp)
    per_key = m.groupBy(*[f"c{i}" for i in cmp.key_positions]).agg(
        F.bit_or(MASK).alias("_seen"),
        F.max((F.col(MASK) != BOTH_MASK).cast("int")).alias("_unmatched"),
    )
    status = (
        F.when((F.col("_seen").bitwiseAND(LEFT_TAG)) == 0, F.lit("inserted"))
        .when((F.col("_seen").bitwiseAND(RIGHT_TAG)) == 0, F.lit("deleted"))
        .when(F.col("_unmatched") == 1, F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return per_key.select(*_key_columns(cmp, per_key), status.alias(status_column))


def key_match_counts(cmp: Comparison, rows: DataFrame | None = None) -> DataFrame:
    """Per key with one-sided rows: rows each side brings to the key match and diff rows produced.

    ``diff_rows`` is ``left_rows * right_rows`` when both are positive, else
    their sum, so its total equals the size of the diff without running the
    join that would produce it. ``rows`` are the one-sided rows of
    :func:`unmatched` if already at hand.
    """
    u = unmatched(cmp) if rows is None else rows
    per_key = u.groupBy(*[f"c{i}" for i in cmp.key_positions]).agg(
        F.count(F.when(F.col(MASK) == LEFT_TAG, 1)).alias("left_rows"),
        F.count(F.when(F.col(MASK) == RIGHT_TAG, 1)).alias("right_rows"),
    )
    l, r = F.col("left_rows"), F.col("right_rows")
    diff_rows = F.when((l > 0) & (r > 0), l * r).otherwise(l + r)
    return per_key.select(*_key_columns(cmp, per_key), l, r, diff_rows.alias("diff_rows"))


def diff_size(cmp: Comparison, rows: DataFrame | None = None) -> DataFrame:
    """One row, ``diff_count``: the number of diff rows, computed per key without the join."""
    if cmp.keyless:
        u = unmatched(cmp) if rows is None else rows
        return u.agg(F.count(F.lit(1)).alias("diff_count"))
    return key_match_counts(cmp, rows).agg(F.coalesce(F.sum("diff_rows"), F.lit(0)).cast("bigint").alias("diff_count"))


def changes_by_key(cmp: Comparison, *group: str) -> DataFrame:
    """``inserted``, ``deleted`` and ``changed`` diff rows per value of the key columns ``group``, or in all.

    Summed from the per-key counts of :func:`key_match_counts`, so the join
    that makes the diff rows never runs.
    """
    l, r = F.col("left_rows"), F.col("right_rows")
    return key_match_counts(cmp).groupBy(*group).agg(
        F.sum(F.when(l == 0, r).otherwise(0)).alias("inserted"),
        F.sum(F.when(r == 0, l).otherwise(0)).alias("deleted"),
        F.sum(l * r).alias("changed"),
    )


def keyed_type_counts(cmp: Comparison, count_column: str = "rows") -> DataFrame:
    """What :func:`diff_type_counts` gives for the keyed diff of ``cmp``, without building that diff."""
    o = cmp.options
    labels = [(o.insert_label, "inserted"), (o.delete_label, "deleted"), (o.change_label, "changed")]
    entries = [F.struct(F.lit(label).alias(o.diff_type_column), F.col(n).alias(count_column)) for label, n in labels]
    return changes_by_key(cmp).select(F.inline(F.array(*entries))).where(F.col(count_column) > 0)


def comparison_counts(cmp: Comparison, left: DataFrame, right: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """One row: ``left_count``, ``right_count`` (repeats included) and ``diff_count``.

    The three counts run as branches of a single job: each branch reduces
    to one row before the final union.
    """
    counts = (
        left.agg(F.count(F.lit(1)).alias("n")).select(F.lit(0).alias("_i"), "n")
        .unionByName(right.agg(F.count(F.lit(1)).alias("n")).select(F.lit(1).alias("_i"), "n"))
        .unionByName(diff_size(cmp, rows).select(F.lit(2).alias("_i"), F.col("diff_count").alias("n")))
    )
    return counts.agg(
        F.max(F.when(F.col("_i") == 0, F.col("n"))).alias("left_count"),
        F.max(F.when(F.col("_i") == 1, F.col("n"))).alias("right_count"),
        F.max(F.when(F.col("_i") == 2, F.col("n"))).alias("diff_count"),
    )


def diff_type_counts(diff: DataFrame, options: DiffOptions = DEFAULT_OPTIONS, count_column: str = "rows") -> DataFrame:
    """Diff rows per label; labels without rows do not appear."""
    label = options.diff_type_column
    return diff.groupBy(label).agg(F.count(F.lit(1)).alias(count_column))


def keyless_counts(cmp: Comparison, options: DiffOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Label counts of a whole-row diff: distinct rows only on the left (D) or right (I)."""
    u = unmatched(cmp)
    label = F.when(F.col(MASK) == LEFT_TAG, F.lit(options.delete_label)).otherwise(F.lit(options.insert_label))
    return u.groupBy(label.alias(options.diff_type_column)).agg(F.count(F.lit(1)).alias("rows"))


def changed_column_frequency(diff: DataFrame, values: Sequence[str], options: DiffOptions = DEFAULT_OPTIONS) -> DataFrame:
    """For each value column, the number of change rows in which it changed.

    Every value column appears, with its position from 1, even when it never
    changed. A column changed in a row when its two versions differ
    null-safely, which is exactly when its slot in the changed-columns text
    holds its name.
    """
    types = {f.name: f.dataType for f in diff.schema.fields}
    is_change = F.col(options.diff_type_column) == options.change_label
    sums = []
    for i, v in enumerate(values):
        ln, rn = options.left_name(v), options.right_name(v)
        lc = comparable_form(F.col(ln), types[ln])
        rc = comparable_form(F.col(rn), types[rn])
        sums.append(F.count(F.when(is_change & ~same_value(lc, rc), 1)).alias(f"n{i}"))
    if not sums:
        return diff.sparkSession.createDataFrame([], "position int, column_name string, changed_rows bigint")
    totals = diff.where(is_change).agg(*sums)
    entries = F.array(
        *[
            F.struct(F.lit(i + 1).alias("position"), F.lit(v).alias("column_name"), F.col(f"n{i}").alias("changed_rows"))
            for i, v in enumerate(values)
        ]
    )
    return totals.select(F.inline(entries))


def diff_by_group(diff: DataFrame, group: Column, options: DiffOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Per group value: counts of inserted, deleted and changed diff rows."""
    label = F.col(options.diff_type_column)
    return diff.groupBy(group).agg(
        F.count(F.when(label == options.insert_label, 1)).alias("inserted"),
        F.count(F.when(label == options.delete_label, 1)).alias("deleted"),
        F.count(F.when(label == options.change_label, 1)).alias("changed"),
    )


def side_totals(left: DataFrame, right: DataFrame, group: Column, group_name: str, measures: Sequence[tuple[str, Column]] = ()) -> DataFrame:
    """Per group value on both sides: row counts and sums of each measure.

    ``left_rows``/``right_rows`` count rows (0 where a side has none);
    ``left_<m>``/``right_<m>`` sum the non-null values (null if none).
    """
    lsel = left.select(group.alias(group_name), F.lit(LEFT_TAG).alias("_s"), *[c.alias(n) for n, c in measures])
    rsel = right.select(group.alias(group_name), F.lit(RIGHT_TAG).alias("_s"), *[c.alias(n) for n, c in measures])
    both = lsel.unionByName(rsel)
    aggs = [
        F.count(F.when(F.col("_s") == LEFT_TAG, 1)).alias("left_rows"),
        F.count(F.when(F.col("_s") == RIGHT_TAG, 1)).alias("right_rows"),
    ]
    for n, _ in measures:
        aggs.append(F.sum(F.when(F.col("_s") == LEFT_TAG, F.col(n))).alias(f"left_{n}"))
        aggs.append(F.sum(F.when(F.col("_s") == RIGHT_TAG, F.col(n))).alias(f"right_{n}"))
    return both.groupBy(group_name).agg(*aggs)


def duplicate_keys(cmp: Comparison, left_name: str = "left", right_name: str = "right") -> DataFrame:
    """Keys held by two or more rows on a side, with their row and distinct-row counts.

    First the copies of each distinct row are counted (hashed on whole rows,
    so a hot key spreads out), then the per-key totals are combined map-side.
    """
    keys = [f"c{i}" for i in cmp.key_positions]
    u = cmp.tagged_union()
    per_row = u.groupBy(MASK, *cmp.positional).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy(MASK, *keys).agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).where(F.col("rows") >= 2)
    side = F.when(F.col(MASK) == LEFT_TAG, F.lit(left_name)).otherwise(F.lit(right_name))
    return per_key.select(side.alias(SIDE), *_key_columns(cmp, per_key), "rows", "distinct_rows")


def column_profile(cmp: Comparison, left_name: str = "left", right_name: str = "right", exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """Per side and compared column: null rows, non-null rows and distinct non-null values.

    Each column is counted on its own: its scan reads no other column, and
    repeated values are combined map-side. With ``exact=False`` only
    ``approx_distinct`` (HyperLogLog++ at relative standard deviation ``rsd``)
    is returned, a single pass with no shuffle beyond one small partial result
    per task.
    """
    u = cmp.tagged_union()
    if exact:
        profiles = [_value_counts(u, i, name, left_name, right_name) for i, name in enumerate(cmp.columns)]
        return reduce(DataFrame.unionAll, profiles)
    types = {f.name: f.dataType for f in u.schema.fields}
    aggs = []
    for i in range(len(cmp.columns)):
        c = F.col(f"c{i}")
        # Hash the null-aware form, so values differing only in where nested nulls sit stay apart.
        value = F.when(c.isNotNull(), null_aware(c, types[f"c{i}"]))
        aggs.append(F.approx_count_distinct(value, rsd).cast("double").alias(f"d{i}"))
    # Each side on its own, without a group, so that an empty side has its row too.
    left_only, right_only = (u.where(F.col(MASK) == tag).agg(*aggs).withColumn(MASK, F.lit(tag)) for tag in (LEFT_TAG, RIGHT_TAG))
    entries = F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(f"d{i}").alias("approx_distinct")) for i, name in enumerate(cmp.columns)
    ])
    side = F.when(F.col(MASK) == LEFT_TAG, F.lit(left_name)).otherwise(F.lit(right_name))
    return left_only.unionByName(right_only).select(side.alias(SIDE), F.inline(entries))


def _value_counts(tagged: DataFrame, index: int, name: str, left_name: str, right_name: str) -> DataFrame:
    """The profile of one column: a row for each side, also for an empty one."""
    value, n = F.col("value"), F.col("n")
    per_value = tagged.select(MASK, F.col(f"c{index}").alias("value")).groupBy(MASK, "value").agg(F.count(F.lit(1)).alias("n"))

    def of_side(tag: int, side: str) -> Column:
        own = F.col(MASK) == tag
        return F.struct(
            F.lit(side).alias(SIDE),
            F.lit(name).alias("column_name"),
            F.coalesce(F.sum(F.when(own & value.isNull(), n)), F.lit(0).cast("long")).alias("null_rows"),
            F.coalesce(F.sum(F.when(own & value.isNotNull(), n)), F.lit(0).cast("long")).alias("non_null_rows"),
            F.count(F.when(own & value.isNotNull(), 1)).alias("distinct_values"),
        )

    sides = F.array(of_side(LEFT_TAG, left_name), of_side(RIGHT_TAG, right_name))
    return per_value.agg(sides.alias("sides")).select(F.inline("sides"))
