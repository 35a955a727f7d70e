"""Jobs over all four snapshot pairs at once: schema checks, column alignment and verdicts."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.jobs.tables import read_table
from snapdiff.operators.columns import check_schema_frames, check_schemas, column_alignment, kept_positions
from snapdiff.operators.mapping import column_mapping
from snapdiff.plans.verdict import compare_pair, summary_frame

# Each pair with its key and exclusions: (name, tables, keys, excluded names).
PAIR_SETTINGS = (
    ("ledger", "ledger", ("account_id", "entry_no"), ("load_ts", "migrated_by")),
    ("partners", "partners", ("partner_code", "market"), ()),
    ("readings", "readings", (), ()),
    ("rates", "rates", ("base", "quote", "rate_date"), ()),
)

SCHEMA_CHECKS = (
    ("ledger_raw", "ledger", ("account_id", "entry_no"), ()),
    *PAIR_SETTINGS,
)


def _pair(spark: SparkSession, tables_dir: str, table: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, f"{table}_old"), read_table(spark, tables_dir, f"{table}_new")


def schema_check_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each snapshot pair, whether it can be diffed under its key and the first rule it breaks."""
    results = []
    for name, table, keys, excluded in SCHEMA_CHECKS:
        left, right = _pair(spark, tables_dir, table)
        lcols = [left.columns[i] for i in kept_positions(left.columns, excluded)]
        rcols = [right.columns[i] for i in kept_positions(right.columns, excluded)]
        results.append((name, check_schemas(lcols, rcols, keys)))
    return check_schema_frames(spark, results)


def column_alignment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions and types of every column on both sides of each pair."""
    pairs = []
    for name, table, _, _ in PAIR_SETTINGS:
        left, right = _pair(spark, tables_dir, table)
        pairs.append((name, left.schema, right.schema))
    return column_alignment(spark, pairs)


def infer_column_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which columns of each snapshot pair hold the same data, judged by their values instead of their names."""
    return reduce(DataFrame.unionByName, [
        column_mapping(*_pair(spark, tables_dir, table)).select(F.lit(name).alias("dataset"), "*")
        for name, table, _, _ in PAIR_SETTINGS
    ])


def compare_snapshot_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict per snapshot pair with its own key and exclusions; the pairs are compared concurrently."""

    def verdict(setting):
        name, table, keys, excluded = setting
        left, right = _pair(spark, tables_dir, table)
        return compare_pair(name, left, right, keys, exclude=excluded)

    with ThreadPoolExecutor(max_workers=len(PAIR_SETTINGS)) as pool:
        verdicts = list(pool.map(verdict, PAIR_SETTINGS))
    return summary_frame(spark, verdicts).drop("sample_path")


# Reference SQL (DuckDB) of the column alignment: DuckDB's type names are
# mapped to Spark's short names for the types these tables use.
_SPARK_TYPE_SQL = """
  CASE WHEN starts_with(t, 'struct(')
       THEN replace(replace(regexp_replace(t, '^struct\\((.*)\\)$', 'struct<\\1>'), ', ', ','), ' ', ':')
       ELSE regexp_replace(t, '^(\\w+)\\[\\]$', 'array<\\1>') END"""

_TYPE_TEXT_SQL = """replace(replace(replace(replace(replace(replace(replace(replace(column_type,
  'TIMESTAMP', 'timestamp_ntz'), 'VARCHAR', 'string'), 'BIGINT', 'bigint'), 'INTEGER', 'int'),
  'DOUBLE', 'double'), 'DATE', 'date'), 'DECIMAL', 'decimal'), 'STRUCT', 'struct')"""


def _described(pair: str, side: str, table: str) -> str:
    return (
        f"SELECT '{pair}' AS pair, '{side}' AS side, column_name, CAST(row_number() OVER () AS INTEGER) AS position, "
        f"{_TYPE_TEXT_SQL} AS t FROM (DESCRIBE {table})"
    )


COLUMN_ALIGNMENT_REPORT_SQL = f"""
WITH d AS ({' UNION ALL '.join(_described(p, side, f"{t}_{suffix}") for p, t, _, _ in PAIR_SETTINGS
                               for side, suffix in (("left", "old"), ("right", "new")))}),
     typed AS (SELECT pair, side, column_name, position, {_SPARK_TYPE_SQL} AS spark_type FROM d),
     l AS (SELECT * FROM typed WHERE side = 'left'),
     r AS (SELECT * FROM typed WHERE side = 'right')
SELECT coalesce(l.pair, r.pair) AS pair, coalesce(l.column_name, r.column_name) AS column_name,
       l.position AS left_position, r.position AS right_position,
       l.spark_type AS left_type, r.spark_type AS right_type,
       CASE WHEN l.spark_type IS NULL OR r.spark_type IS NULL THEN NULL ELSE l.spark_type = r.spark_type END AS same_type
FROM l FULL OUTER JOIN r ON l.pair = r.pair AND l.column_name = r.column_name
"""
