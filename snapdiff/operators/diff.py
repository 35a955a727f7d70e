"""The keyed and keyless diff of two snapshots.

Semantics: restrict both sides to the compared columns, drop every distinct
row that occurs on both sides (repeats count once), then pair the remaining
left and right rows on null-safe key equality. A pair is a change (``C``), an
unpaired left row a delete (``D``) and an unpaired right row an insert
(``I``); m left and n right rows of one key give m x n changes.

Plan: both sides are renamed to positional names (so dotted or odd names and
shared lineage cannot confuse the analyzer), tagged 1 and 2, unioned and
grouped by every compared column with ``bit_or`` of the tag. That is one
shuffle of the data, hash-partitioned on whole rows (a hot key does not land
in one task) and combined map-side (repeated rows collapse before the
shuffle). Mask 3 marks a common row; only mask 1 and 2 rows travel further,
into the key match.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdiff.functions.comparable import (
    changed_columns,
    comparable_form,
    row_fingerprint,
    string_alignment,
)
from snapdiff.operators.columns import SchemaCheck, check_schemas, kept_positions
from snapdiff.options import DEFAULT_OPTIONS, DiffOptions
from snapdiff.session import saved

LEFT_TAG = 1
RIGHT_TAG = 2
BOTH_MASK = 3
MASK = "_mask"
# One-sided rows of a key, or pairs of them, that the key match gives to one task.
HOT_KEY_PAIRS = 1_000_000


class SchemaMismatch(ValueError):
    """Raised when two tables break a schema rule; carries the :class:`SchemaCheck`."""

    def __init__(self, check: SchemaCheck):
        super().__init__(f"{check.rule}: {check.message}")
        self.check = check


@dataclass
class Comparison:
    """Two snapshots prepared for comparison.

    ``left`` and ``right`` hold only the compared columns under positional
    names ``c0 .. cN`` (left schema order), with types aligned so that a
    union keeps every value distinct that should stay distinct.
    """

    columns: list[str]
    keys: list[str]
    values: list[str]
    left: DataFrame
    right: DataFrame
    map_columns: set[int] = field(default_factory=set)
    options: DiffOptions = DEFAULT_OPTIONS

    @property
    def positional(self) -> list[str]:
        return [f"c{i}" for i in range(len(self.columns))]

    def position(self, name: str) -> int:
        return self.columns.index(name)

    @property
    def key_positions(self) -> list[int]:
        return [self.position(k) for k in self.keys]

    @property
    def value_positions(self) -> list[int]:
        return [self.position(v) for v in self.values]

    @property
    def keyless(self) -> bool:
        return not self.values

    def tagged_union(self) -> DataFrame:
        """Both sides in one frame with a ``_mask`` tag: 1 left, 2 right."""
        return self.left.withColumn(MASK, F.lit(LEFT_TAG)).unionByName(
            self.right.withColumn(MASK, F.lit(RIGHT_TAG))
        )

    def output(self, frame: DataFrame, index: int) -> Column:
        """Positional column ``index`` of ``frame`` in its original form (maps restored)."""
        col = frame[f"c{index}"]
        if index in self.map_columns:
            col = F.map_from_entries(col)
        return col

    def named(self, frame: DataFrame) -> DataFrame:
        """Give positional columns back their names (extra columns are kept)."""
        extra = [c for c in frame.columns if c not in set(self.positional)]
        return frame.select(
            *[self.output(frame, i).alias(n) for i, n in enumerate(self.columns)],
            *[frame[c] for c in extra],
        )


def prepare(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str] = (),
    *,
    exclude: Sequence[str] = (),
    exclude_patterns: Sequence[str] = (),
    options: DiffOptions = DEFAULT_OPTIONS,
) -> Comparison:
    """Exclude, validate and align two tables; raises :class:`SchemaMismatch`.

    Exclusions resolve against each side's own schema. Keys are optional: no
    keys means the whole compared row is the key. A single name may be given
    as a plain string for keys and exclusions.
    """
    keys, exclude, exclude_patterns = (
        [v] if isinstance(v, str) else list(v) for v in (keys, exclude, exclude_patterns)
    )
    lpos = kept_positions(left.columns, exclude, exclude_patterns)
    rpos = kept_positions(right.columns, exclude, exclude_patterns)
    lcols = [left.columns[i] for i in lpos]
    rcols = [right.columns[i] for i in rpos]
    check = check_schemas(lcols, rcols, keys, options)
    if not check.is_compatible:
        raise SchemaMismatch(check)
    key_list = list(keys) if keys else list(lcols)
    values = [c for c in lcols if c not in set(key_list)]

    lfields = [left.schema.fields[i] for i in lpos]
    rfields = [right.schema.fields[i] for i in rpos]
    lraw = left.toDF(*[f"_l{i}" for i in range(len(left.columns))])
    rraw = right.toDF(*[f"_r{i}" for i in range(len(right.columns))])
    lsel, rsel, maps = [], [], set()
    for j, (li, ri, lf, rf) in enumerate(zip(lpos, rpos, lfields, rfields)):
        lc, rc = lraw[f"_l{li}"], rraw[f"_r{ri}"]
        if isinstance(lf.dataType, T.MapType) or isinstance(rf.dataType, T.MapType):
            maps.add(j)
            lc = comparable_form(lc, lf.dataType)
            rc = comparable_form(rc, rf.dataType)
        else:
            target = string_alignment(lf.dataType, rf.dataType)
            if target is not None:
                lc, rc = lc.cast(target), rc.cast(target)
        lsel.append(lc.alias(f"c{j}"))
        rsel.append(rc.alias(f"c{j}"))
    return Comparison(
        columns=lcols,
        keys=key_list,
        values=values,
        left=lraw.select(*lsel),
        right=rraw.select(*rsel),
        map_columns=maps,
        options=options,
    )


def membership(cmp: Comparison) -> DataFrame:
    """Distinct compared rows with ``_mask``: 1 only left, 2 only right, 3 both."""
    return cmp.tagged_union().groupBy(*cmp.positional).agg(F.bit_or(MASK).alias(MASK))


def unmatched(cmp: Comparison, method: str = "exact") -> DataFrame:
    """Distinct rows found on one side only, the input of the key match.

    ``method="exact"`` (default) groups whole rows. ``method="fingerprint"``
    first groups only two 64-bit hashes per row (null positions and float
    edge values included), so the full-data shuffle carries about 20 bytes
    a row instead of the row itself. Only rows whose fingerprint is
    one-sided are then fetched, through a semi join that adaptive execution
    broadcasts when that set is small, and grouped exactly. Two different
    rows are taken as equal only if both hashes collide (odds of about
    2**-128 per pair). This pays off for wide rows, such as long free text,
    when few rows differ.
    """
    if method == "exact":
        return membership(cmp).where(F.col(MASK) != BOTH_MASK)
    if method != "fingerprint":
        raise ValueError(f"unknown membership method: {method}")
    tagged = cmp.tagged_union()
    types = {f.name: f.dataType for f in tagged.schema.fields}
    h1, h2 = row_fingerprint([F.col(c) for c in cmp.positional], [types[c] for c in cmp.positional])
    hashed = tagged.withColumn("_h1", h1).withColumn("_h2", h2)
    per_print = hashed.groupBy("_h1", "_h2").agg(F.bit_or(MASK).alias("_seen"))
    one_sided = per_print.where(F.col("_seen") != BOTH_MASK).select("_h1", "_h2")
    candidates = hashed.join(one_sided, ["_h1", "_h2"], "left_semi")
    return candidates.groupBy(*cmp.positional).agg(F.bit_or(MASK).alias(MASK))


def _typed_null(dtype: T.DataType) -> Column:
    return F.lit(None).cast(dtype)


def key_sides(cmp: Comparison, rows: DataFrame, extra: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """The one-sided rows split into a left frame (``l0..``, ``_lp``) and a right frame (``r0..``, ``_rp``).

    ``_lp``/``_rp`` mark presence, so a row whose values are all null is still
    told apart from an absent side. ``extra`` columns get the prefix ``l`` or
    ``r`` as well.
    """

    def side(tag: int, prefix: str) -> DataFrame:
        return rows.where(F.col(MASK) == tag).select(
            *[F.col(f"c{i}").alias(f"{prefix}{i}") for i in range(len(cmp.columns))],
            *[F.col(c).alias(f"{prefix}{c}") for c in extra],
            F.lit(True).alias(f"_{prefix}p"),
        )

    return side(LEFT_TAG, "l"), side(RIGHT_TAG, "r")


def key_condition(cmp: Comparison, first: DataFrame, second: DataFrame, first_prefix: str = "l", second_prefix: str = "r") -> Column:
    """Null-safe equality of all key columns between two side frames."""
    cond = None
    for i in cmp.key_positions:
        term = first[f"{first_prefix}{i}"].eqNullSafe(second[f"{second_prefix}{i}"])
        cond = term if cond is None else cond & term
    return cond


def match_by_key(cmp: Comparison, rows: DataFrame, how: str = "full_outer") -> DataFrame:
    """Join the left and right one-sided rows on null-safe key equality; m and n rows of a key give m x n pairs."""
    left, right = key_sides(cmp, rows)
    return left.join(right, key_condition(cmp, left, right), how)


def classify_changes(frame: DataFrame, options: DiffOptions = DEFAULT_OPTIONS) -> Column:
    """The label of a matched row from the presence markers: insert, delete or change."""
    return (
        F.when(frame["_lp"].isNull(), F.lit(options.insert_label))
        .when(frame["_rp"].isNull(), F.lit(options.delete_label))
        .otherwise(F.lit(options.change_label))
    )


def changed_slots(cmp: Comparison, frame: DataFrame, both_present: bool = False) -> Column:
    """The changed-columns text of a matched row; empty unless both sides are present."""
    pairs = [(frame[f"l{i}"], frame[f"r{i}"]) for i in cmp.value_positions]
    slots = changed_columns(pairs, cmp.values, cmp.options.separator)
    if both_present:
        return slots
    return F.when(frame["_lp"].isNull() | frame["_rp"].isNull(), F.lit("")).otherwise(slots)


def side_by_side(
    cmp: Comparison,
    frame: DataFrame,
    label: Column,
    changed: Column,
    key_side: str = "both",
    has_left: bool = True,
    has_right: bool = True,
) -> DataFrame:
    """The diff table's projection: label, changed columns, merged keys, then both versions of each value.

    ``key_side`` names where keys come from (``l``, ``r`` or ``both`` for
    the present side); a side marked absent yields typed nulls. Maps are
    restored from their comparable form.
    """
    o = cmp.options
    types = {f.name: f.dataType for f in frame.schema.fields}

    def restore(col: Column, i: int) -> Column:
        return F.map_from_entries(col) if i in cmp.map_columns else col

    def typed_null(i: int) -> Column:
        return _typed_null(types.get(f"l{i}") or types.get(f"r{i}"))

    cols = [label.alias(o.diff_type_column), changed.alias(o.changed_columns_column)]
    for k, i in zip(cmp.keys, cmp.key_positions):
        kc = F.coalesce(frame[f"l{i}"], frame[f"r{i}"]) if key_side == "both" else frame[f"{key_side}{i}"]
        cols.append(restore(kc, i).alias(k))
    for v, i in zip(cmp.values, cmp.value_positions):
        lc = frame[f"l{i}"] if has_left else typed_null(i)
        rc = frame[f"r{i}"] if has_right else typed_null(i)
        cols.append(restore(lc, i).alias(o.left_name(v)))
        cols.append(restore(rc, i).alias(o.right_name(v)))
    return frame.select(*cols)


def diff_from_unmatched(
    cmp: Comparison, rows: DataFrame, strategy: str = "salted", hot_pairs: int = HOT_KEY_PAIRS
) -> DataFrame:
    """Build the diff table from the one-sided rows of :func:`unmatched`.

    ``strategy="salted"`` (default) finds the keys with more than
    ``hot_pairs`` one-sided rows or pairs of them (from per-key counts,
    combined map-side) and spreads each over as many tasks as its work needs:
    rows of the larger side get one salt each by their hash, and those of the
    smaller side are repeated once per salt. So the full outer join on key and
    salt yields every pair exactly once. Other keys have a single salt.

    ``strategy="full_outer"`` is the same join without salts. It saves the
    counts, and puts all rows and pairs of a key in one task.

    ``strategy="split"`` computes changes with an inner join and deletes and
    inserts with two anti joins over the same two key shuffles. Adaptive
    execution can split skewed partitions of inner and anti joins but not of
    a full outer join, so a key with many unmatched rows on both sides (m x n
    changes) spreads over many tasks. It reads the row membership three times
    as often, so it pays off only for such hot keys.
    """
    o = cmp.options
    if cmp.keyless:
        return rows.select(
            F.when(F.col(MASK) == LEFT_TAG, F.lit(o.delete_label))
            .otherwise(F.lit(o.insert_label))
            .alias(o.diff_type_column),
            F.lit("").alias(o.changed_columns_column),
            *[cmp.output(rows, i).alias(cmp.columns[i]) for i in cmp.key_positions],
        )
    if strategy == "full_outer":
        joined = match_by_key(cmp, rows, "full_outer")
        return side_by_side(cmp, joined, classify_changes(joined, o), changed_slots(cmp, joined))
    if strategy == "salted":
        return _salted_key_match(cmp, rows, hot_pairs)
    if strategy != "split":
        raise ValueError(f"unknown join strategy: {strategy}")
    left, right = key_sides(cmp, rows)
    cond = key_condition(cmp, left, right)
    pairs = left.join(right, cond, "inner")
    deletes = left.join(right, cond, "left_anti")
    inserts = right.join(left, key_condition(cmp, right, left, "r", "l"), "left_anti")
    return (
        side_by_side(cmp, pairs, F.lit(o.change_label), changed_slots(cmp, pairs, both_present=True), "l")
        .unionByName(side_by_side(cmp, deletes, F.lit(o.delete_label), F.lit(""), "l", True, False))
        .unionByName(side_by_side(cmp, inserts, F.lit(o.insert_label), F.lit(""), "r", False, True))
    )


def hot_keys(cmp: Comparison, rows: DataFrame, target: int) -> DataFrame:
    """Keys (``hc0``..) with more than ``target`` one-sided rows or pairs, and how to spread them.

    ``_salts`` is the number of tasks that share the key's work, and
    ``_small`` the tag of the side with fewer rows, which each of them needs.
    """
    keys = [f"c{i}" for i in cmp.key_positions]
    per_key = rows.groupBy(*keys).agg(
        F.count(F.when(F.col(MASK) == LEFT_TAG, 1)).alias("_ln"),
        F.count(F.when(F.col(MASK) == RIGHT_TAG, 1)).alias("_rn"),
    )
    ln, rn = F.col("_ln"), F.col("_rn")
    work = F.greatest(ln * rn, ln + rn)
    return per_key.where(work > target).select(
        *[F.col(k).alias(f"h{k}") for k in keys],
        F.least(F.ceil(work / F.lit(target)), F.greatest(ln, rn)).cast("int").alias("_salts"),
        F.when(ln < rn, F.lit(LEFT_TAG)).otherwise(F.lit(RIGHT_TAG)).alias("_small"),
    )


def _salted_key_match(cmp: Comparison, rows: DataFrame, hot_pairs: int) -> DataFrame:
    hot = hot_keys(cmp, rows, hot_pairs)
    cond = F.lit(True)
    for i in cmp.key_positions:
        cond = cond & rows[f"c{i}"].eqNullSafe(hot[f"hc{i}"])
    repeated = F.coalesce((F.col("_salts") > 1) & (F.col(MASK) == F.col("_small")), F.lit(False))
    own = F.pmod(F.xxhash64(*cmp.positional), F.coalesce("_salts", F.lit(1))).cast("int")
    salts = F.when(repeated, F.sequence(F.lit(0), F.col("_salts") - 1)).otherwise(F.array(own))
    salted = rows.join(hot, cond, "left_outer").select(
        *rows.columns, repeated.alias("_repeated"), F.explode(salts).alias("_salt")
    )
    left, right = key_sides(cmp, salted, ("_salt", "_repeated"))
    joined = left.join(right, (left["l_salt"] == right["r_salt"]) & key_condition(cmp, left, right), "full_outer")
    # A repeated row that met none of the other side's rows under one salt is no
    # insert or delete: its key has such rows, and its other copies meet them.
    idle = (joined["_lp"].isNull() & joined["r_repeated"]) | (joined["_rp"].isNull() & joined["l_repeated"])
    joined = joined.where(~idle)
    return side_by_side(cmp, joined, classify_changes(joined, cmp.options), changed_slots(cmp, joined))


def first_keys(cmp: Comparison, rows: DataFrame, n: int) -> DataFrame:
    """The one-sided rows of the ``n`` smallest keys, nulls first."""
    keys = [f"c{i}" for i in cmp.key_positions]
    smallest = rows.select(*[F.col(k).alias(f"k{k}") for k in keys]).distinct()
    smallest = smallest.orderBy(*[F.col(f"k{k}").asc_nulls_first() for k in keys]).limit(n)
    same = F.lit(True)
    for k in keys:
        same = same & rows[k].eqNullSafe(smallest[f"k{k}"])
    return rows.join(smallest, same, "left_semi")


def diff(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str] = (),
    *,
    exclude: Sequence[str] = (),
    exclude_patterns: Sequence[str] = (),
    options: DiffOptions = DEFAULT_OPTIONS,
    strategy: str = "stored",
    membership_method: str = "exact",
) -> DataFrame:
    """Diff table of ``left`` against ``right``.

    Columns: the label, the changed-columns slots, the keys in the caller's
    order, then ``left_x``/``right_x`` per value column in left schema order.
    Without value columns (no keys, or every column a key) only inserts and
    deletes occur and the compared columns appear under their own names.
    Raises :class:`SchemaMismatch` if the schemas break a rule.

    ``strategy="stored"`` (default) compares the rows at once and stores those
    found on one side only in the checkpoint folder. The table returned reads
    that store, so it costs the same however often it is used, and salts are
    added only if some key needs them. The other strategies leave everything to
    the first use of the table (see :func:`diff_from_unmatched`);
    ``membership_method`` picks how common rows are cancelled (see
    :func:`unmatched`).
    """
    cmp = prepare(left, right, keys, exclude=exclude, exclude_patterns=exclude_patterns, options=options)
    rows = unmatched(cmp, membership_method)
    if strategy == "stored" and (cmp.keyless or not _storable(rows)):
        strategy = "salted"
    if strategy == "stored":
        rows = saved(rows, "one-sided-rows")
        strategy = "full_outer" if hot_keys(cmp, rows, HOT_KEY_PAIRS).isEmpty() else "salted"
    return diff_from_unmatched(cmp, rows, strategy)


def _storable(rows: DataFrame) -> bool:
    """Whether Parquet can hold every column."""
    return not any(kind in rows.schema.simpleString() for kind in ("void", "interval", "variant"))


def row_membership(
    left: DataFrame,
    right: DataFrame,
    *,
    exclude: Sequence[str] = (),
    exclude_patterns: Sequence[str] = (),
    side_column: str = "side",
) -> DataFrame:
    """Every distinct compared row with ``side`` = ``both``, ``left`` or ``right``.

    The set step behind the diff: ``left`` and ``right`` rows are exactly the
    rows that enter the key match.
    """
    cmp = prepare(left, right, (), exclude=exclude, exclude_patterns=exclude_patterns)
    m = membership(cmp)
    side = (
        F.when(F.col(MASK) == BOTH_MASK, F.lit("both"))
        .when(F.col(MASK) == LEFT_TAG, F.lit("left"))
        .otherwise(F.lit("right"))
    )
    return cmp.named(m.withColumn(side_column, side).drop(MASK))


def copy_counts(cmp: Comparison) -> DataFrame:
    """Distinct compared rows with their number of copies on each side.

    Partial aggregation counts copies map-side, so repeated rows never travel
    one by one.
    """
    u = cmp.tagged_union()
    return u.groupBy(*cmp.positional).agg(
        F.count(F.when(F.col(MASK) == LEFT_TAG, 1)).alias("left_copies"),
        F.count(F.when(F.col(MASK) == RIGHT_TAG, 1)).alias("right_copies"),
    )


def multiset_diff(
    left: DataFrame,
    right: DataFrame,
    *,
    exclude: Sequence[str] = (),
    exclude_patterns: Sequence[str] = (),
) -> DataFrame:
    """Distinct rows whose number of copies differs between the sides.

    The multiplicity the set-based diff ignores; a count is 0 where a row is
    absent.
    """
    cmp = prepare(left, right, (), exclude=exclude, exclude_patterns=exclude_patterns)
    counts = copy_counts(cmp).where(F.col("left_copies") != F.col("right_copies"))
    return cmp.named(counts)


def repeated_rows(df: DataFrame, *, min_copies: int = 2, copies_column: str = "copies") -> DataFrame:
    """Distinct rows held at least ``min_copies`` times, with their copy count."""
    names = df.columns
    pos = df.toDF(*[f"c{i}" for i in range(len(names))])
    counted = pos.groupBy(*pos.columns).agg(F.count(F.lit(1)).alias(copies_column))
    counted = counted.where(F.col(copies_column) >= min_copies)
    return counted.select(*[counted[f"c{i}"].alias(n) for i, n in enumerate(names)], counted[copies_column])
