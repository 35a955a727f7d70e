"""Finding the column sets that identify a row, to choose the key of a diff.

The search goes level by level: sets of one column, then of two, and so on. A
set that contains a key already found isn't smallest and is never tried. Most
others fail on a small sample of rows already; those that survive it are
counted together in one pass over all rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.comparable import row_fingerprint
from snapdiff.session import saved

#: Rows of each table that the driver looks at before Spark counts a column set.
SAMPLE_ROWS = 20_000
#: Column sets counted in one pass.
SETS_PER_PASS = 100


def _hashed_rows(tables: Sequence[DataFrame], columns: Sequence[str]) -> DataFrame:
    """Each table's distinct rows as two hashes per column (``a0``, ``b0``, ...), numbered by ``table``."""
    parts = []
    for number, table in enumerate(tables):
        fields = table.toDF(*[f"c{i}" for i in range(len(table.columns))])
        places = [table.columns.index(name) for name in columns]
        hashes = [row_fingerprint([fields[f"c{p}"]], [table.schema[p].dataType]) for p in places]
        parts.append(fields.select(
            F.lit(number).alias("table"),
            *[pair[k].alias(f"{side}{i}") for i, pair in enumerate(hashes) for k, side in enumerate("ab")],
        ))
    return reduce(DataFrame.unionByName, parts).distinct()


def _repeats_in(sample: Sequence[list[tuple]], columns: tuple[int, ...]) -> bool:
    """Whether two sampled rows of one table agree in all ``columns``."""
    return any(len({tuple(row[i] for i in columns) for row in rows}) < len(rows) for rows in sample)


def _not_unique(rows: DataFrame, sets: Sequence[tuple[int, ...]]) -> set[int]:
    """The positions in ``sets`` of those in which two rows of a table agree."""
    prints = F.array(*[
        F.struct(
            F.lit(number).alias("set"), F.xxhash64(*[f"a{i}" for i in columns]).alias("a"),
            F.xxhash64(*[f"b{i}" for i in columns]).alias("b"),
        )
        for number, columns in enumerate(sets)
    ])
    groups = rows.select("table", F.inline(prints)).groupBy("table", "set", "a", "b").agg(F.count("*").alias("n"))
    return {r["set"] for r in groups.where("n > 1").select("set").distinct().collect()}


def _next_level(failed: Sequence[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Sets of one more column all of whose subsets failed, so that none of them contains a key."""
    known, grown = set(failed), []
    by_start: dict[tuple[int, ...], list[int]] = {}
    for columns in sorted(failed):
        by_start.setdefault(columns[:-1], []).append(columns[-1])
    for start, lasts in by_start.items():
        for pair in combinations(lasts, 2):
            columns = (*start, *pair)
            if all(columns[:i] + columns[i + 1:] in known for i in range(len(columns))):
                grown.append(columns)
    return grown


def find_minimal_keys(tables: Sequence[DataFrame], sample_rows: int = SAMPLE_ROWS) -> list[tuple[str, ...]]:
    """Every smallest set of columns in which no two distinct rows of any one table agree.

    The tables share their column names; the first one's order is used. Repeated
    rows count once. Null equals null, NaN equals NaN and -0.0 equals 0.0.
    Values are compared by two 64-bit hashes. In tables without rows every
    single column is a key. The sample only spares Spark the sets that it rules
    out, and doesn't change the result.
    """
    columns = tables[0].columns
    for table in tables[1:]:
        if sorted(table.columns) != sorted(columns):
            raise ValueError("the tables must have the same columns")
    rows = saved(_hashed_rows(tables, columns), "hashed-rows")
    firsts = [f"a{i}" for i in range(len(columns))]
    sample = [
        rows.where(F.col("table") == number).select(*firsts).limit(sample_rows).collect() for number in range(len(tables))
    ]
    keys: list[tuple[int, ...]] = []
    level = [(i,) for i in range(len(columns))]
    while level:
        failed = [columns_ for columns_ in level if _repeats_in(sample, columns_)]
        open_sets = sorted(set(level) - set(failed))
        for start in range(0, len(open_sets), SETS_PER_PASS):
            batch = open_sets[start:start + SETS_PER_PASS]
            repeated = _not_unique(rows, batch)
            failed += [batch[i] for i in repeated]
            keys += [found for i, found in enumerate(batch) if i not in repeated]
        level = _next_level(failed)
    return [tuple(columns[i] for i in key) for key in keys]


def minimal_keys(tables: Sequence[DataFrame], separator: str = "::", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """:func:`find_minimal_keys` as a table: key_columns (names joined by ``separator``) and column_count."""
    found = find_minimal_keys(tables, sample_rows)
    return tables[0].sparkSession.createDataFrame(
        [(separator.join(key), len(key)) for key in found], "key_columns string, column_count int"
    )
