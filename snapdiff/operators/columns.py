"""Column exclusion and the schema rules that decide whether two tables can be diffed."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from snapdiff.options import DEFAULT_OPTIONS, DiffOptions


def matches_any(name: str, patterns: Iterable[str]) -> bool:
    """True if the whole ``name`` matches one of the regular expressions, case-sensitively.

    Patterns use Python ``re`` syntax; Java-only constructs such as ``\\p{..}``
    classes are not available.
    """
    return any(re.fullmatch(p, name) is not None for p in patterns)


def excluded_names(columns: Sequence[str], names: Iterable[str] = (), patterns: Iterable[str] = ()) -> list[str]:
    """The columns of ``columns`` removed by exact ``names`` or whole-name ``patterns``.

    A single name or pattern may be given as a plain string.
    """
    names = {names} if isinstance(names, str) else set(names)
    patterns = [patterns] if isinstance(patterns, str) else list(patterns)
    return [c for c in columns if c in names or matches_any(c, patterns)]


def kept_positions(columns: Sequence[str], names: Iterable[str] = (), patterns: Iterable[str] = ()) -> list[int]:
    """Positions of the columns that survive exclusion, in schema order."""
    dropped = set(excluded_names(columns, names, patterns))
    return [i for i, c in enumerate(columns) if c not in dropped]


def exclude_columns(df: DataFrame, names: Iterable[str] = (), patterns: Iterable[str] = ()) -> DataFrame:
    """Drop the columns named exactly in ``names`` or matched whole by a regex in ``patterns``.

    A name that matches no column is ignored. The remaining columns keep
    their order; being a projection, the drop reaches the Parquet scan.
    """
    positions = kept_positions(df.columns, names, patterns)
    if len(positions) == len(df.columns):
        return df
    original = df.columns
    renamed = df.toDF(*[f"_c{i}" for i in range(len(original))])
    return renamed.select(*[renamed[f"_c{i}"].alias(original[i]) for i in positions])


def exclusion_report(spark: SparkSession, sides: Sequence[tuple[str, Sequence[str]]], names: Iterable[str] = (), patterns: Iterable[str] = ()) -> DataFrame:
    """One row per column of each side: ``side, position, column_name, excluded``.

    Resolves exclusions against schemas only; no data is read.
    """
    names = [names] if isinstance(names, str) else list(names)
    patterns = [patterns] if isinstance(patterns, str) else list(patterns)
    rows = []
    for side, columns in sides:
        dropped = set(excluded_names(columns, names, patterns))
        for i, c in enumerate(columns, start=1):
            rows.append((side, i, c, c in dropped))
    return spark.createDataFrame(rows, "side string, position int, column_name string, excluded boolean")


@dataclass(frozen=True)
class SchemaCheck:
    """Outcome of :func:`check_schemas`; ``rule`` and ``message`` are ``None`` when compatible."""

    is_compatible: bool
    rule: str | None = None
    message: str | None = None


COMPATIBLE = SchemaCheck(True)


def _join(columns: Sequence[str]) -> str:
    return "::".join(columns)


def output_names(keys: Sequence[str], values: Sequence[str], options: DiffOptions) -> list[str]:
    """Column names of a keyed diff table, in order."""
    names = [options.diff_type_column, options.changed_columns_column, *keys]
    for v in values:
        names += [options.left_name(v), options.right_name(v)]
    return names


def check_schemas(
    left_columns: Sequence[str],
    right_columns: Sequence[str],
    keys: Sequence[str] = (),
    options: DiffOptions = DEFAULT_OPTIONS,
) -> SchemaCheck:
    """Decide whether two column lists (after exclusion) can be diffed under ``keys``.

    Rules apply in order and the first failure is returned: repeated names,
    different column counts, no column left, names differing in spelling,
    case or order, keys that are not compared columns (a repeated key fails
    too), and output names that clash with each other. Types are not checked
    here; type conflicts surface when the diff runs.
    """
    left_columns = list(left_columns)
    right_columns = list(right_columns)
    if len(set(left_columns)) != len(left_columns) or len(set(right_columns)) != len(right_columns):
        return SchemaCheck(
            False,
            "duplicate_columns",
            f"A side repeats a column name. Left: {_join(left_columns)}. Right: {_join(right_columns)}.",
        )
    if len(left_columns) != len(right_columns):
        return SchemaCheck(
            False,
            "column_count",
            f"Column counts differ: left has {len(left_columns)} ({_join(left_columns)}), "
            f"right has {len(right_columns)} ({_join(right_columns)}).",
        )
    if not left_columns:
        return SchemaCheck(False, "empty_schema", "No column is left to compare.")
    if left_columns != right_columns:
        return SchemaCheck(
            False,
            "column_names",
            f"Column names differ in spelling, case or order. Left: {_join(left_columns)}. "
            f"Right: {_join(right_columns)}.",
        )
    if isinstance(keys, str):
        keys = [keys]
    key_list = list(keys) if keys else list(left_columns)
    missing = Counter(key_list) - Counter(left_columns)
    if missing:
        return SchemaCheck(
            False,
            "missing_keys",
            f"Key columns not among the compared columns: {', '.join(sorted(missing))}. "
            f"Compared: {_join(left_columns)}.",
        )
    values = [c for c in left_columns if c not in set(key_list)]
    names = output_names(key_list, values, options)
    clashes = sorted(n for n, k in Counter(names).items() if k > 1)
    if clashes:
        return SchemaCheck(
            False,
            "reserved_name",
            f"Output column names clash: {', '.join(clashes)}. Keys: {_join(key_list)}.",
        )
    return COMPATIBLE


def check_schema_frames(spark: SparkSession, checks: Sequence[tuple[str, SchemaCheck]]) -> DataFrame:
    """Schema checks as a table: ``check, is_compatible, rule, message``."""
    rows = [(name, c.is_compatible, c.rule, c.message) for name, c in checks]
    return spark.createDataFrame(rows, "check string, is_compatible boolean, rule string, message string")


def column_alignment(spark: SparkSession, pairs: Sequence[tuple[str, T.StructType, T.StructType]]) -> DataFrame:
    """Column-by-column alignment of schema pairs.

    One row per pair and exact column name on either side with positions
    (from 1) and short SQL type names on both sides; ``same_type`` is null
    unless the column exists on both sides. Only schemas are inspected.
    """
    rows = []
    for pair, left, right in pairs:
        lpos = {f.name: (i, f.dataType.simpleString()) for i, f in reversed(list(enumerate(left.fields, 1)))}
        rpos = {f.name: (i, f.dataType.simpleString()) for i, f in reversed(list(enumerate(right.fields, 1)))}
        names = list(dict.fromkeys([f.name for f in left.fields] + [f.name for f in right.fields]))
        for name in names:
            lp, lt = lpos.get(name, (None, None))
            rp, rt = rpos.get(name, (None, None))
            same = (lt == rt) if lt is not None and rt is not None else None
            rows.append((pair, name, lp, rp, lt, rt, same))
    return spark.createDataFrame(
        rows,
        "pair string, column_name string, left_position int, right_position int, "
        "left_type string, right_type string, same_type boolean",
    )
