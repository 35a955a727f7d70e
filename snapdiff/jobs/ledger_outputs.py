"""Ledger diff jobs that save their result: JSON samples and exports, a partitioned table, a rolled-forward target.

Each job writes into a new folder under the session's checkpoint folder and
returns what it wrote, read back with the diff schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapdiff.jobs.ledger import LEDGER_DIFF_SQL, LEDGER_KEYS, ledger_diff
from snapdiff.session import scratch_path
from snapdiff.sources.sinks import read_json, read_partitioned, write_diff_sample, write_json, write_partitioned


def ledger_diff_sample_write(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Save the first 100 ledger diff rows in key order as JSON lines; return them read back."""
    d = ledger_diff(spark, tables_dir)
    path = output or scratch_path(spark, "ledger-diff-sample")
    write_diff_sample(d, path, LEDGER_KEYS, n=100)
    return read_json(spark, path, d.schema)


def ledger_diff_export_json(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Export the whole ledger diff as JSON lines; return it read back."""
    d = ledger_diff(spark, tables_dir)
    path = output or scratch_path(spark, "ledger-diff-json")
    write_json(d, path)
    return read_json(spark, path, d.schema)


def ledger_diff_partitioned_write(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Store the ledger diff as Parquet partitioned by label; return the table read back."""
    d = ledger_diff(spark, tables_dir)
    path = output or scratch_path(spark, "ledger-diff-by-label")
    write_partitioned(d, path, ["diff_type"], mode="overwrite")
    return read_partitioned(spark, path, d.schema)


# Reference SQL (DuckDB): what each job must read back.

LEDGER_DIFF_SAMPLE_WRITE_SQL = f"""
SELECT * FROM ({LEDGER_DIFF_SQL})
ORDER BY account_id ASC NULLS FIRST, entry_no ASC NULLS FIRST, diff_type ASC NULLS FIRST,
         changed_columns ASC NULLS FIRST, left_booked_at ASC NULLS FIRST, right_booked_at ASC NULLS FIRST,
         left_value_date ASC NULLS FIRST, right_value_date ASC NULLS FIRST, left_amount ASC NULLS FIRST,
         right_amount ASC NULLS FIRST, left_currency ASC NULLS FIRST, right_currency ASC NULLS FIRST,
         left_status ASC NULLS FIRST, right_status ASC NULLS FIRST, left_memo ASC NULLS FIRST,
         right_memo ASC NULLS FIRST, left_tags ASC NULLS FIRST, right_tags ASC NULLS FIRST,
         left_origin ASC NULLS FIRST, right_origin ASC NULLS FIRST
LIMIT 100
"""

LEDGER_DIFF_EXPORT_JSON_SQL = LEDGER_DIFF_SQL

LEDGER_DIFF_PARTITIONED_WRITE_SQL = LEDGER_DIFF_SQL
