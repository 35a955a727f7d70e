"""Reading the snapshot tables a job works on, and SQL text shared by the jobs' reference queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def keyed_diff_sql(left_sql: str, right_sql: str, keys: Sequence[str], values: Sequence[str]) -> str:
    """Reference SQL (DuckDB dialect) of a keyed diff of two row sets.

    Set difference both ways, then a full outer join on null-safe key
    equality; written independently of the Spark plan so that the two can be
    checked against each other.
    """
    on = " AND ".join(f"l.{k} IS NOT DISTINCT FROM r.{k}" for k in keys)
    slots = ", ".join(
        f"CASE WHEN l.{v} IS NOT DISTINCT FROM r.{v} THEN '' ELSE '{v}' END" for v in values
    )
    key_cols = ", ".join(f"coalesce(l.{k}, r.{k}) AS {k}" for k in keys)
    value_cols = ", ".join(f"l.{v} AS left_{v}, r.{v} AS right_{v}" for v in values)
    return f"""
WITH a AS ({left_sql}),
     b AS ({right_sql}),
     l AS (SELECT *, 1 AS present FROM (SELECT * FROM a EXCEPT SELECT * FROM b)),
     r AS (SELECT *, 1 AS present FROM (SELECT * FROM b EXCEPT SELECT * FROM a))
SELECT CASE WHEN l.present IS NULL THEN 'I' WHEN r.present IS NULL THEN 'D' ELSE 'C' END AS diff_type,
       CASE WHEN l.present IS NULL OR r.present IS NULL THEN ''
            ELSE concat_ws('::', {slots}) END AS changed_columns,
       {key_cols},
       {value_cols}
FROM l FULL OUTER JOIN r ON {on}
"""
