"""Reconciliation jobs over the meter reading snapshots (``readings_old`` against ``readings_new``).

Readings have no key: the whole row identifies a reading, and repeated
readings are common, so these jobs use the keyless (whole-row) diff and copy
counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.jobs.tables import keyed_diff_sql, read_table
from snapdiff.operators import stats
from snapdiff.operators.diff import diff, multiset_diff, repeated_rows

READING_COLUMNS = ("meter_code", "read_at", "register", "kwh", "quality", "source_line")


def readings_pair(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The old and new meter reading snapshots."""
    return read_table(spark, tables_dir, "readings_old"), read_table(spark, tables_dir, "readings_new")


def readings_diff_keyless(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct readings found on one side only (D old only, I new only)."""
    left, right = readings_pair(spark, tables_dir)
    return diff(left, right)


def readings_diff_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyless reading diff rows per label."""
    return stats.diff_type_counts(readings_diff_keyless(spark, tables_dir))


def readings_multiset_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose number of copies differs between the snapshots."""
    left, right = readings_pair(spark, tables_dir)
    return multiset_diff(left, right)


def readings_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings stored more than once within a snapshot, with their copy counts."""
    left, right = readings_pair(spark, tables_dir)
    cols = list(READING_COLUMNS)
    lrep = repeated_rows(left.select(*cols)).select(F.lit("left").alias("side"), *cols, "copies")
    rrep = repeated_rows(right.select(*cols)).select(F.lit("right").alias("side"), *cols, "copies")
    return lrep.unionByName(rrep)


READING_SLOT = ("meter_code", "read_at", "register")


def readings_estimate_replacements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated readings that the new snapshot replaced by a measured one for the same meter slot.

    A keyed diff on (meter, slot, register); its changes whose old quality is
    ``est`` and new quality ``ok``, with both energy values.
    """
    left, right = readings_pair(spark, tables_dir)
    d = diff(left, right, READING_SLOT)
    replaced = d.where(
        (F.col("diff_type") == "C") & (F.col("left_quality") == "est") & (F.col("right_quality") == "ok")
    )
    return replaced.select(*READING_SLOT, F.col("left_kwh").alias("estimated_kwh"), F.col("right_kwh").alias("measured_kwh"))


def readings_backfilled_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings found only in the new snapshot whose slot lies before the meter's latest old reading.

    These fill gaps in a period the old snapshot already covered, as opposed
    to readings that simply extend a meter's series.
    """
    left, _ = readings_pair(spark, tables_dir)
    latest = left.groupBy("meter_code").agg(F.max("read_at").alias("old_latest_read_at"))
    added = readings_diff_keyless(spark, tables_dir).where(F.col("diff_type") == "I")
    joined = added.join(latest, "meter_code")
    return joined.where(F.col("read_at") < F.col("old_latest_read_at")).select(
        "meter_code", "read_at", "register", "kwh", "quality", "old_latest_read_at"
    )


def readings_meter_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter, distinct readings only in the old or only in the new snapshot."""
    d = readings_diff_keyless(spark, tables_dir)
    return d.groupBy("meter_code").agg(
        F.count(F.when(F.col("diff_type") == "D", 1)).alias("only_left"),
        F.count(F.when(F.col("diff_type") == "I", 1)).alias("only_right"),
    )


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.

READINGS_DIFF_KEYLESS_SQL = """
SELECT 'D' AS diff_type, '' AS changed_columns, * FROM (SELECT * FROM readings_old EXCEPT SELECT * FROM readings_new)
UNION ALL
SELECT 'I', '', * FROM (SELECT * FROM readings_new EXCEPT SELECT * FROM readings_old)
"""

READINGS_DIFF_TYPE_COUNTS_SQL = f"SELECT diff_type, count(*) AS rows FROM ({READINGS_DIFF_KEYLESS_SQL}) GROUP BY diff_type"

READINGS_MULTISET_DIFF_SQL = """
WITH u AS (SELECT *, 1 AS l, 0 AS r FROM readings_old UNION ALL SELECT *, 0, 1 FROM readings_new)
SELECT meter_code, read_at, register, kwh, quality, source_line,
       CAST(sum(l) AS BIGINT) AS left_copies, CAST(sum(r) AS BIGINT) AS right_copies
FROM u GROUP BY ALL HAVING sum(l) <> sum(r)
"""

READINGS_DUPLICATE_ROWS_SQL = """
SELECT 'left' AS side, *, count(*) AS copies FROM readings_old GROUP BY ALL HAVING count(*) >= 2
UNION ALL
SELECT 'right' AS side, *, count(*) AS copies FROM readings_new GROUP BY ALL HAVING count(*) >= 2
"""

READINGS_METER_DRIFT_SQL = f"""
SELECT meter_code, count(*) FILTER (WHERE diff_type = 'D') AS only_left, count(*) FILTER (WHERE diff_type = 'I') AS only_right
FROM ({READINGS_DIFF_KEYLESS_SQL}) GROUP BY meter_code
"""

READINGS_MEMBERSHIP_SQL = """
SELECT *, 'both' AS side FROM (SELECT * FROM readings_old INTERSECT SELECT * FROM readings_new)
UNION ALL SELECT *, 'left' FROM (SELECT * FROM readings_old EXCEPT SELECT * FROM readings_new)
UNION ALL SELECT *, 'right' FROM (SELECT * FROM readings_new EXCEPT SELECT * FROM readings_old)
"""

READINGS_ESTIMATE_REPLACEMENTS_SQL = f"""
SELECT meter_code, read_at, register, left_kwh AS estimated_kwh, right_kwh AS measured_kwh
FROM ({keyed_diff_sql("SELECT * FROM readings_old", "SELECT * FROM readings_new",
                      ("meter_code", "read_at", "register"), ("kwh", "quality", "source_line"))})
WHERE diff_type = 'C' AND left_quality = 'est' AND right_quality = 'ok'
"""

READINGS_BACKFILLED_READINGS_SQL = f"""
WITH latest AS (SELECT meter_code, max(read_at) AS old_latest_read_at FROM readings_old GROUP BY meter_code)
SELECT d.meter_code, d.read_at, d.register, d.kwh, d.quality, l.old_latest_read_at
FROM ({READINGS_DIFF_KEYLESS_SQL}) d JOIN latest l ON d.meter_code = l.meter_code
WHERE d.diff_type = 'I' AND d.read_at < l.old_latest_read_at
"""
