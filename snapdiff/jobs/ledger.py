"""Reconciliation jobs over the two ledger snapshots (``ledger_old`` against ``ledger_new``).

The ledger key ``(account_id, entry_no)`` is not unique and may hold nulls;
``entry_no`` is an int on the old side and a bigint on the new one, and the
export time ``load_ts`` and the new-only ``migrated_by`` are never compared.
Each function takes the folder holding the tables and returns a lazy
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.jobs.tables import keyed_diff_sql, read_table
from snapdiff.operators import approx, stats
from snapdiff.operators.bisect import bisect_differences
from snapdiff.operators.causes import consistent_recodings, difference_drivers
from snapdiff.operators.columns import exclude_columns, exclusion_report
from snapdiff.operators.diff import diff, multiset_diff, prepare, row_membership
from snapdiff.operators.gaps import balance_breaks, total_bridge
from snapdiff.options import DiffOptions

LEDGER_KEYS = ("account_id", "entry_no")
LEDGER_EXCLUDED = ("load_ts", "migrated_by")
LEDGER_VALUES = ("booked_at", "value_date", "amount", "currency", "status", "memo", "tags", "origin")
FINANCIAL_EXCLUDED_PATTERNS = ("load_ts", "migrated_by", "memo", "tags", "origin")


def ledger_pair(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The old and new ledger snapshots."""
    return read_table(spark, tables_dir, "ledger_old"), read_table(spark, tables_dir, "ledger_new")


def ledger_comparison(spark: SparkSession, tables_dir: str, keys=LEDGER_KEYS):
    """The ledger snapshots prepared for comparison under ``keys``, export columns excluded."""
    left, right = ledger_pair(spark, tables_dir)
    return prepare(left, right, keys, exclude=LEDGER_EXCLUDED)


def ledger_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship keyed diff: inserted, deleted and changed entries side by side."""
    left, right = ledger_pair(spark, tables_dir)
    return diff(left, right, LEDGER_KEYS, exclude=LEDGER_EXCLUDED)


def ledger_diff_custom_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger diff with caller-chosen column names, side prefixes and labels."""
    left, right = ledger_pair(spark, tables_dir)
    options = DiffOptions(
        diff_type_column="op",
        changed_columns_column="changed",
        left_prefix="old",
        right_prefix="new",
        insert_label="insert",
        delete_label="delete",
        change_label="update",
    )
    return diff(left, right, LEDGER_KEYS, exclude=LEDGER_EXCLUDED, options=options)


def ledger_diff_financial_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger diff over the financial columns only, free text, tags and origin excluded by pattern."""
    left, right = ledger_pair(spark, tables_dir)
    return diff(left, right, LEDGER_KEYS, exclude_patterns=FINANCIAL_EXCLUDED_PATTERNS)


def normalized_ledger_text(frame: DataFrame) -> DataFrame:
    """Currency trimmed and upper-cased, memo without trailing spaces: how the new system writes them."""
    return frame.withColumn("currency", F.upper(F.trim(F.col("currency")))).withColumn(
        "memo", F.rtrim(F.col("memo"))
    )


def ledger_diff_normalized_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger diff after folding the old system's currency and memo formatting on both sides.

    Separates real changes from formatting drift between the exporting
    systems: rows that differed only in currency case and spaces or in
    trailing memo spaces cancel.
    """
    left, right = ledger_pair(spark, tables_dir)
    return diff(normalized_ledger_text(left), normalized_ledger_text(right), LEDGER_KEYS, exclude=LEDGER_EXCLUDED)


def ledger_balance_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each account's running balance parted between the ledgers, when it agreed again and how far it was off.

    Currencies are trimmed and upper-cased first, so a respelt currency is no break.
    """
    currency = F.upper(F.regexp_replace("currency", r"^\s+|\s+$", ""))
    left, right = (side.withColumn("currency", currency) for side in ledger_pair(spark, tables_dir))
    cmp = prepare(left, right, LEDGER_KEYS, exclude=LEDGER_EXCLUDED)
    breaks = balance_breaks(cmp, ["account_id", "currency"], "value_date", "amount")
    return breaks.withColumn("largest_gap", F.col("largest_gap").cast("decimal(29,2)"))


def ledger_control_total_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gap between both ledgers' control totals by cause: lost, added and changed entries, and copies."""
    bridge = total_bridge(ledger_comparison(spark, tables_dir), "currency", "amount")
    return bridge.withColumn("amount_gap", F.col("amount_gap").cast("decimal(29,2)"))


def ledger_backdated_inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserted entries booked before their account's latest booking in the old snapshot.

    Such entries were slipped into a period the old export already covered.
    The old side is reduced to one latest booking time per account (combined
    map-side) before it meets the inserted rows.
    """
    left, _ = ledger_pair(spark, tables_dir)
    latest = left.groupBy("account_id").agg(F.max("booked_at").alias("old_latest_booked_at"))
    inserts = ledger_diff(spark, tables_dir).where(F.col("diff_type") == "I")
    joined = inserts.join(latest, inserts["account_id"].eqNullSafe(latest["account_id"]), "inner")
    return joined.where(F.col("right_booked_at") < F.col("old_latest_booked_at")).select(
        inserts["account_id"],
        "entry_no",
        F.col("right_booked_at").alias("booked_at"),
        "old_latest_booked_at",
        F.col("right_amount").alias("amount"),
        F.col("right_currency").alias("currency"),
    )


def ledger_value_date_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changed entries whose only differing column is the value date, counted by the shift in days."""
    d = ledger_diff(spark, tables_dir)
    only_value_date = "::value_date" + "::" * (len(LEDGER_VALUES) - 2)
    moved = d.where((F.col("diff_type") == "C") & (F.col("changed_columns") == only_value_date))
    shift = F.datediff(F.col("right_value_date"), F.col("left_value_date"))
    return moved.groupBy(shift.alias("shift_days")).agg(F.count(F.lit(1)).alias("rows"))


def ledger_hot_key_pairs(spark: SparkSession, tables_dir: str, min_pairs: int = 2) -> DataFrame:
    """Keys whose one-sided rows pair into at least ``min_pairs`` change rows, the m x n blow-up to know before a key match."""
    counts = stats.key_match_counts(ledger_comparison(spark, tables_dir))
    both = (F.col("left_rows") > 0) & (F.col("right_rows") > 0)
    return counts.where(both & (F.col("diff_rows") >= min_pairs)).select(
        "account_id", "entry_no", "left_rows", "right_rows", F.col("diff_rows").alias("change_rows")
    )


def ledger_diff_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger diff rows per change label."""
    return stats.keyed_type_counts(ledger_comparison(spark, tables_dir))


def ledger_key_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ledger key as inserted, deleted, same or changed."""
    return stats.key_status(ledger_comparison(spark, tables_dir))


def ledger_key_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key: one-sided rows each side brings to the key match, and the diff rows they make."""
    return stats.key_match_counts(ledger_comparison(spark, tables_dir))


def ledger_comparison_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of both snapshots and of their diff (uncapped)."""
    left, right = ledger_pair(spark, tables_dir)
    cmp = prepare(left, right, LEDGER_KEYS, exclude=LEDGER_EXCLUDED)
    return stats.comparison_counts(cmp, left, right)


def ledger_keyless_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label counts of a whole-row diff of the ledger, as a run without keys gives."""
    return stats.keyless_counts(ledger_comparison(spark, tables_dir, keys=()))


def ledger_row_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ledger rows as common to both snapshots or found on one side only."""
    left, right = ledger_pair(spark, tables_dir)
    return row_membership(left, right, exclude=LEDGER_EXCLUDED)


def ledger_multiset_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ledger rows whose number of copies differs between the snapshots."""
    left, right = ledger_pair(spark, tables_dir)
    return multiset_diff(left, right, exclude=LEDGER_EXCLUDED)


def ledger_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys held by several rows on a side, and whether those copies agree."""
    return stats.duplicate_keys(ledger_comparison(spark, tables_dir))


def ledger_null_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with null key parts on each side."""
    left, right = ledger_pair(spark, tables_dir)
    a, e = F.col("account_id").isNull(), F.col("entry_no").isNull()
    counts = [
        F.count(F.when(a, 1)).alias("null_account"),
        F.count(F.when(e, 1)).alias("null_entry"),
        F.count(F.when(a & e, 1)).alias("null_both"),
    ]
    old, new = (side.agg(*counts).select(F.lit(name).alias(stats.SIDE), "*") for side, name in ((left, "left"), (right, "right")))
    return old.union(new)


def ledger_control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts and exact amount sums per currency as stored, on both snapshots."""
    left, right = ledger_pair(spark, tables_dir)
    totals = stats.side_totals(left, right, F.col("currency"), "currency", [("amount", F.col("amount"))])
    return totals.select("currency", "left_rows", "right_rows", "left_amount", "right_amount")


def ledger_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts per booking day on both snapshots."""
    left, right = ledger_pair(spark, tables_dir)
    totals = stats.side_totals(left, right, F.to_date("booked_at"), "booked_date")
    return totals.select("booked_date", "left_rows", "right_rows")


def ledger_changed_column_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each value column changed among the changed ledger rows."""
    return stats.changed_column_frequency(ledger_diff(spark, tables_dir), LEDGER_VALUES)


def ledger_diff_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserted, deleted and changed entries per account."""
    return stats.changes_by_key(ledger_comparison(spark, tables_dir), "account_id")


def ledger_diff_by_booked_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserted, deleted and changed entries per booking day of the present version."""
    d = ledger_diff(spark, tables_dir)
    day = F.to_date(F.when(F.col("diff_type") == "I", F.col("right_booked_at")).otherwise(F.col("left_booked_at")))
    return stats.diff_by_group(d, day.alias("booked_date"))


def ledger_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matrix of status changes among changed entries."""
    d = ledger_diff(spark, tables_dir)
    moved = d.where((F.col("diff_type") == "C") & ~F.col("left_status").eqNullSafe(F.col("right_status")))
    return moved.groupBy("left_status", "right_status").agg(F.count(F.lit(1)).alias("rows"))


def ledger_amount_drift_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net exact amount change per new-side currency among changed entries."""
    d = ledger_diff(spark, tables_dir)
    c = d.where((F.col("diff_type") == "C") & F.col("left_amount").isNotNull() & F.col("right_amount").isNotNull())
    return c.groupBy("right_currency").agg(
        F.count(F.lit(1)).alias("changed_rows"),
        F.sum(F.col("right_amount") - F.col("left_amount")).alias("net_change"),
    )


def ledger_exclude_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The new ledger snapshot without the export bookkeeping columns."""
    return exclude_columns(read_table(spark, tables_dir, "ledger_new"), ["load_ts", "migrated_by", "no_such_column"])


def ledger_exclude_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which ledger columns on each side the exclusion patterns remove."""
    left, right = ledger_pair(spark, tables_dir)
    return exclusion_report(spark, [("left", left.columns), ("right", right.columns)], patterns=["load_.*", ".*_BY", ".*_by"])


def ledger_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null, non-null and exact distinct counts per compared column and side."""
    return stats.column_profile(ledger_comparison(spark, tables_dir))


def ledger_approx_column_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct values per compared column and side."""
    return stats.column_profile(ledger_comparison(spark, tables_dir), exact=False, rsd=0.01)


def ledger_approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct keys per side."""
    left, right = ledger_pair(spark, tables_dir)
    return approx.distinct_keys(left, right, LEDGER_KEYS)


def ledger_approx_changed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of keys whose rows differ, without building the diff."""
    return approx.changed_keys(ledger_comparison(spark, tables_dir))


def ledger_amount_delta_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of the absolute amount corrections among changed entries."""
    d = ledger_diff(spark, tables_dir)
    c = d.where(
        (F.col("diff_type") == "C")
        & F.col("left_amount").isNotNull()
        & F.col("right_amount").isNotNull()
        & (F.col("left_amount") != F.col("right_amount"))
    )
    delta = F.abs(F.col("right_amount") - F.col("left_amount")).cast("double")
    return approx.quantiles(c.select(delta.alias("delta")), "delta", [0.5, 0.9, 0.99], value_name="delta_at_q")


def ledger_sampled_diff_estimate(spark: SparkSession, tables_dir: str, fraction: float = 0.1) -> DataFrame:
    """Diff counts per label estimated from a consistent sample of keys."""
    left, right = ledger_pair(spark, tables_dir)
    return approx.sampled_diff_estimate(left, right, LEDGER_KEYS, fraction, exclude=LEDGER_EXCLUDED)


def ledger_difference_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What old entries without an equal new one have in common: their share by currency, status and channel."""
    attributes = {"currency": F.col("currency"), "status": F.col("status"), "channel": F.col("origin.channel")}
    return difference_drivers(ledger_comparison(spark, tables_dir), attributes)


def ledger_consistent_recodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currencies, statuses and memos that the new system always rewrites in the same way."""
    return consistent_recodings(ledger_comparison(spark, tables_dir), ["currency", "status", "memo"])


def ledger_bisect_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose rows differ, found by narrowing fingerprint comparisons round by round."""
    return bisect_differences(ledger_comparison(spark, tables_dir))


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.

LEDGER_OLD_COMPARED_SQL = (
    "SELECT account_id, CAST(entry_no AS BIGINT) AS entry_no, booked_at, value_date, amount, "
    "currency, status, memo, tags, origin FROM ledger_old"
)
LEDGER_NEW_COMPARED_SQL = (
    "SELECT account_id, CAST(entry_no AS BIGINT) AS entry_no, booked_at, value_date, amount, "
    "currency, status, memo, tags, origin FROM ledger_new"
)

LEDGER_DIFF_SQL = keyed_diff_sql(LEDGER_OLD_COMPARED_SQL, LEDGER_NEW_COMPARED_SQL, LEDGER_KEYS, LEDGER_VALUES)

LEDGER_DIFF_CUSTOM_NAMES_SQL = f"""
SELECT CASE diff_type WHEN 'I' THEN 'insert' WHEN 'D' THEN 'delete' ELSE 'update' END AS op,
       changed_columns AS changed, account_id, entry_no,
       left_booked_at AS old_booked_at, right_booked_at AS new_booked_at,
       left_value_date AS old_value_date, right_value_date AS new_value_date,
       left_amount AS old_amount, right_amount AS new_amount,
       left_currency AS old_currency, right_currency AS new_currency,
       left_status AS old_status, right_status AS new_status,
       left_memo AS old_memo, right_memo AS new_memo,
       left_tags AS old_tags, right_tags AS new_tags,
       left_origin AS old_origin, right_origin AS new_origin
FROM ({LEDGER_DIFF_SQL})
"""

LEDGER_DIFF_FINANCIAL_COLUMNS_SQL = keyed_diff_sql(
    "SELECT account_id, CAST(entry_no AS BIGINT) AS entry_no, booked_at, value_date, amount, currency, status FROM ledger_old",
    "SELECT account_id, CAST(entry_no AS BIGINT) AS entry_no, booked_at, value_date, amount, currency, status FROM ledger_new",
    LEDGER_KEYS,
    ("booked_at", "value_date", "amount", "currency", "status"),
)

LEDGER_DIFF_TYPE_COUNTS_SQL = f"SELECT diff_type, count(*) AS rows FROM ({LEDGER_DIFF_SQL}) GROUP BY diff_type"

LEDGER_MEMBERSHIP_SQL = f"""
WITH a AS ({LEDGER_OLD_COMPARED_SQL}), b AS ({LEDGER_NEW_COMPARED_SQL})
SELECT *, 'both' AS side FROM (SELECT * FROM a INTERSECT SELECT * FROM b)
UNION ALL SELECT *, 'left' AS side FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL SELECT *, 'right' AS side FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
"""

LEDGER_ROW_MEMBERSHIP_SQL = LEDGER_MEMBERSHIP_SQL

LEDGER_KEY_STATUS_SQL = f"""
WITH m AS ({LEDGER_MEMBERSHIP_SQL})
SELECT account_id, entry_no,
       CASE WHEN count(*) FILTER (WHERE side IN ('both', 'left')) = 0 THEN 'inserted'
            WHEN count(*) FILTER (WHERE side IN ('both', 'right')) = 0 THEN 'deleted'
            WHEN count(*) FILTER (WHERE side <> 'both') > 0 THEN 'changed'
            ELSE 'same' END AS status
FROM m GROUP BY account_id, entry_no
"""

LEDGER_KEY_MATCH_COUNTS_SQL = f"""
WITH m AS ({LEDGER_MEMBERSHIP_SQL}),
     k AS (SELECT account_id, entry_no,
                  count(*) FILTER (WHERE side = 'left') AS left_rows,
                  count(*) FILTER (WHERE side = 'right') AS right_rows
           FROM m WHERE side <> 'both' GROUP BY account_id, entry_no)
SELECT account_id, entry_no, left_rows, right_rows,
       CASE WHEN left_rows > 0 AND right_rows > 0 THEN left_rows * right_rows ELSE left_rows + right_rows END AS diff_rows
FROM k
"""

LEDGER_COMPARISON_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM ledger_old) AS left_count,
       (SELECT count(*) FROM ledger_new) AS right_count,
       (SELECT count(*) FROM ({LEDGER_DIFF_SQL})) AS diff_count
"""

LEDGER_KEYLESS_COUNTS_SQL = f"""
WITH a AS ({LEDGER_OLD_COMPARED_SQL}), b AS ({LEDGER_NEW_COMPARED_SQL})
SELECT 'D' AS diff_type, count(*) AS rows FROM (SELECT * FROM a EXCEPT SELECT * FROM b) HAVING count(*) > 0
UNION ALL
SELECT 'I' AS diff_type, count(*) AS rows FROM (SELECT * FROM b EXCEPT SELECT * FROM a) HAVING count(*) > 0
"""

LEDGER_MULTISET_DIFF_SQL = f"""
WITH a AS ({LEDGER_OLD_COMPARED_SQL}), b AS ({LEDGER_NEW_COMPARED_SQL}),
     u AS (SELECT *, 1 AS l, 0 AS r FROM a UNION ALL SELECT *, 0 AS l, 1 AS r FROM b)
SELECT account_id, entry_no, booked_at, value_date, amount, currency, status, memo, tags, origin,
       CAST(sum(l) AS BIGINT) AS left_copies, CAST(sum(r) AS BIGINT) AS right_copies
FROM u GROUP BY ALL HAVING sum(l) <> sum(r)
"""

LEDGER_DUPLICATE_KEYS_SQL = f"""
WITH a AS ({LEDGER_OLD_COMPARED_SQL}), b AS ({LEDGER_NEW_COMPARED_SQL}),
     u AS (SELECT 'left' AS side, * FROM a UNION ALL SELECT 'right' AS side, * FROM b),
     d AS (SELECT side, account_id, entry_no, count(*) AS copies FROM u
           GROUP BY side, account_id, entry_no, booked_at, value_date, amount, currency, status, memo, tags, origin)
SELECT side, account_id, entry_no, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM d GROUP BY side, account_id, entry_no HAVING sum(copies) >= 2
"""

LEDGER_NULL_KEY_COUNTS_SQL = """
SELECT 'left' AS side, count(*) FILTER (WHERE account_id IS NULL) AS null_account,
       count(*) FILTER (WHERE entry_no IS NULL) AS null_entry,
       count(*) FILTER (WHERE account_id IS NULL AND entry_no IS NULL) AS null_both
FROM ledger_old
UNION ALL
SELECT 'right', count(*) FILTER (WHERE account_id IS NULL), count(*) FILTER (WHERE entry_no IS NULL),
       count(*) FILTER (WHERE account_id IS NULL AND entry_no IS NULL)
FROM ledger_new
"""

LEDGER_CONTROL_TOTALS_SQL = """
WITH u AS (SELECT currency, amount, 1 AS l FROM ledger_old UNION ALL SELECT currency, amount, 0 FROM ledger_new)
SELECT currency, count(*) FILTER (WHERE l = 1) AS left_rows, count(*) FILTER (WHERE l = 0) AS right_rows,
       CAST(sum(amount) FILTER (WHERE l = 1) AS DECIMAL(28, 2)) AS left_amount,
       CAST(sum(amount) FILTER (WHERE l = 0) AS DECIMAL(28, 2)) AS right_amount
FROM u GROUP BY currency
"""

LEDGER_DAILY_COUNTS_SQL = """
WITH u AS (SELECT CAST(booked_at AS DATE) AS booked_date, 1 AS l FROM ledger_old
           UNION ALL SELECT CAST(booked_at AS DATE), 0 FROM ledger_new)
SELECT booked_date, count(*) FILTER (WHERE l = 1) AS left_rows, count(*) FILTER (WHERE l = 0) AS right_rows
FROM u GROUP BY booked_date
"""

LEDGER_CHANGED_COLUMN_FREQUENCY_SQL = f"""
WITH c AS (SELECT string_split(changed_columns, '::') AS slots FROM ({LEDGER_DIFF_SQL}) WHERE diff_type = 'C'),
     cols AS (SELECT * FROM (VALUES (1, 'booked_at'), (2, 'value_date'), (3, 'amount'), (4, 'currency'),
                                    (5, 'status'), (6, 'memo'), (7, 'tags'), (8, 'origin')) t(position, column_name))
SELECT position, column_name, (SELECT count(*) FROM c WHERE c.slots[cols.position] = cols.column_name) AS changed_rows
FROM cols
"""

LEDGER_DIFF_BY_ACCOUNT_SQL = f"""
SELECT account_id, count(*) FILTER (WHERE diff_type = 'I') AS inserted,
       count(*) FILTER (WHERE diff_type = 'D') AS deleted, count(*) FILTER (WHERE diff_type = 'C') AS changed
FROM ({LEDGER_DIFF_SQL}) GROUP BY account_id
"""

LEDGER_DIFF_BY_BOOKED_DATE_SQL = f"""
SELECT CAST(CASE WHEN diff_type = 'I' THEN right_booked_at ELSE left_booked_at END AS DATE) AS booked_date,
       count(*) FILTER (WHERE diff_type = 'I') AS inserted,
       count(*) FILTER (WHERE diff_type = 'D') AS deleted, count(*) FILTER (WHERE diff_type = 'C') AS changed
FROM ({LEDGER_DIFF_SQL}) GROUP BY 1
"""

LEDGER_STATUS_TRANSITIONS_SQL = f"""
SELECT left_status, right_status, count(*) AS rows FROM ({LEDGER_DIFF_SQL})
WHERE diff_type = 'C' AND left_status IS DISTINCT FROM right_status GROUP BY left_status, right_status
"""

LEDGER_AMOUNT_DRIFT_BY_CURRENCY_SQL = f"""
SELECT right_currency, count(*) AS changed_rows, CAST(sum(right_amount - left_amount) AS DECIMAL(29, 2)) AS net_change
FROM ({LEDGER_DIFF_SQL})
WHERE diff_type = 'C' AND left_amount IS NOT NULL AND right_amount IS NOT NULL GROUP BY right_currency
"""

LEDGER_EXCLUDE_COLUMNS_SQL = """
SELECT account_id, entry_no, booked_at, value_date, amount, currency, status, memo, tags, origin FROM ledger_new
"""

LEDGER_COLUMN_PROFILE_SQL = f"""
WITH a AS ({LEDGER_OLD_COMPARED_SQL}), b AS ({LEDGER_NEW_COMPARED_SQL}),
     u AS (SELECT 'left' AS side, * FROM a UNION ALL SELECT 'right' AS side, * FROM b)
SELECT side, column_name, null_rows, non_null_rows, distinct_values FROM (
  SELECT side, 'account_id' AS column_name, count(*) - count(account_id) AS null_rows, count(account_id) AS non_null_rows, count(DISTINCT account_id) AS distinct_values FROM u GROUP BY side
  UNION ALL SELECT side, 'entry_no', count(*) - count(entry_no), count(entry_no), count(DISTINCT entry_no) FROM u GROUP BY side
  UNION ALL SELECT side, 'booked_at', count(*) - count(booked_at), count(booked_at), count(DISTINCT booked_at) FROM u GROUP BY side
  UNION ALL SELECT side, 'value_date', count(*) - count(value_date), count(value_date), count(DISTINCT value_date) FROM u GROUP BY side
  UNION ALL SELECT side, 'amount', count(*) - count(amount), count(amount), count(DISTINCT amount) FROM u GROUP BY side
  UNION ALL SELECT side, 'currency', count(*) - count(currency), count(currency), count(DISTINCT currency) FROM u GROUP BY side
  UNION ALL SELECT side, 'status', count(*) - count(status), count(status), count(DISTINCT status) FROM u GROUP BY side
  UNION ALL SELECT side, 'memo', count(*) - count(memo), count(memo), count(DISTINCT memo) FROM u GROUP BY side
  UNION ALL SELECT side, 'tags', count(*) - count(tags), count(tags), count(DISTINCT tags) FROM u GROUP BY side
  UNION ALL SELECT side, 'origin', count(*) - count(origin), count(origin), count(DISTINCT origin) FROM u GROUP BY side
)
"""

LEDGER_BISECT_DIFFERENCES_SQL = f"SELECT account_id, entry_no FROM ({LEDGER_KEY_STATUS_SQL}) WHERE status <> 'same'"

LEDGER_NEW_CONTROL_TOTALS_SQL = """
SELECT currency, count(*) AS rows, CAST(sum(amount) AS DECIMAL(28, 2)) AS amount FROM ledger_new GROUP BY currency
"""

_NORMALIZED_LEDGER = (
    "SELECT account_id, CAST(entry_no AS BIGINT) AS entry_no, booked_at, value_date, amount, "
    "upper(trim(currency)) AS currency, status, rtrim(memo) AS memo, tags, origin FROM {table}"
)

LEDGER_DIFF_NORMALIZED_TEXT_SQL = keyed_diff_sql(
    _NORMALIZED_LEDGER.format(table="ledger_old"),
    _NORMALIZED_LEDGER.format(table="ledger_new"),
    LEDGER_KEYS,
    LEDGER_VALUES,
)

LEDGER_BACKDATED_INSERTS_SQL = f"""
WITH latest AS (SELECT account_id, max(booked_at) AS old_latest_booked_at FROM ledger_old GROUP BY account_id)
SELECT d.account_id, d.entry_no, d.right_booked_at AS booked_at, l.old_latest_booked_at,
       d.right_amount AS amount, d.right_currency AS currency
FROM ({LEDGER_DIFF_SQL}) d JOIN latest l ON d.account_id IS NOT DISTINCT FROM l.account_id
WHERE d.diff_type = 'I' AND d.right_booked_at < l.old_latest_booked_at
"""

LEDGER_VALUE_DATE_SHIFTS_SQL = f"""
SELECT CAST(right_value_date - left_value_date AS INTEGER) AS shift_days, count(*) AS rows
FROM ({LEDGER_DIFF_SQL})
WHERE diff_type = 'C' AND changed_columns = '::value_date::::::::::::'
GROUP BY 1
"""

LEDGER_HOT_KEY_PAIRS_SQL = f"""
SELECT account_id, entry_no, left_rows, right_rows, diff_rows AS change_rows
FROM ({LEDGER_KEY_MATCH_COUNTS_SQL})
WHERE left_rows > 0 AND right_rows > 0 AND diff_rows >= 2
"""

LEDGER_EXCLUDE_PATTERNS_SQL = """
WITH cols AS (
  SELECT 'left' AS side, CAST(row_number() OVER () AS INTEGER) AS position, column_name FROM (DESCRIBE ledger_old)
  UNION ALL
  SELECT 'right', CAST(row_number() OVER () AS INTEGER), column_name FROM (DESCRIBE ledger_new))
SELECT side, position, column_name,
       regexp_full_match(column_name, 'load_.*') OR regexp_full_match(column_name, '.*_BY')
       OR regexp_full_match(column_name, '.*_by') AS excluded
FROM cols
"""

LEDGER_DIFFERENCE_DRIVERS_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM ({LEDGER_OLD_COMPARED_SQL})),
     gone AS (SELECT * FROM l EXCEPT SELECT * FROM ({LEDGER_NEW_COMPARED_SQL})),
     rows AS (SELECT currency, status, origin.channel AS channel, 0 AS u FROM l
              UNION ALL SELECT currency, status, origin.channel, 1 FROM gone)
SELECT concat_ws('::', CASE WHEN grouping(currency) = 0 THEN 'currency' END,
                 CASE WHEN grouping(status) = 0 THEN 'status' END, CASE WHEN grouping(channel) = 0 THEN 'channel' END) AS attributes,
       currency, status, channel, count(*) FILTER (u = 0) AS rows, count(*) FILTER (u = 1) AS unmatched_rows,
       count(*) FILTER (u = 1) / count(*) FILTER (u = 0) AS unmatched_share
FROM rows GROUP BY CUBE (currency, status, channel)
"""

LEDGER_CONSISTENT_RECODINGS_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM ({LEDGER_OLD_COMPARED_SQL})), r AS (SELECT DISTINCT * FROM ({LEDGER_NEW_COMPARED_SQL})),
     l1 AS (SELECT * FROM l QUALIFY count(*) OVER (PARTITION BY account_id, entry_no) = 1),
     r1 AS (SELECT * FROM r QUALIFY count(*) OVER (PARTITION BY account_id, entry_no) = 1),
     pairs AS (SELECT l1.currency AS lc, r1.currency AS rc, l1.status AS ls, r1.status AS rs, l1.memo AS lm, r1.memo AS rm
               FROM l1 JOIN r1 ON l1.account_id IS NOT DISTINCT FROM r1.account_id AND l1.entry_no IS NOT DISTINCT FROM r1.entry_no),
     v AS (SELECT 'currency' AS column_name, lc AS left_value, rc AS right_value FROM pairs
           UNION ALL SELECT 'status', ls, rs FROM pairs UNION ALL SELECT 'memo', lm, rm FROM pairs)
SELECT column_name, left_value, any_value(right_value) AS right_value, count(*) AS keys
FROM v GROUP BY column_name, left_value
HAVING count(*) >= 2 AND count(DISTINCT right_value) + max(CASE WHEN right_value IS NULL THEN 1 ELSE 0 END) = 1
   AND any_value(right_value) IS DISTINCT FROM left_value
"""

_TRIMMED_LEDGER = (
    "SELECT DISTINCT account_id, CAST(entry_no AS BIGINT) AS entry_no, booked_at, value_date, coalesce(amount, 0) AS value, amount, "
    "upper(regexp_replace(currency, '^\\s+|\\s+$', '', 'g')) AS currency, status, memo, tags, origin FROM {table}"
)

LEDGER_BALANCE_BREAKS_SQL = f"""
WITH l AS ({_TRIMMED_LEDGER.format(table="ledger_old")}), r AS ({_TRIMMED_LEDGER.format(table="ledger_new")}),
     days AS (SELECT account_id, currency, value_date AS day, sum(v) AS change FROM (
                SELECT account_id, currency, value_date, -value AS v FROM l
                UNION ALL SELECT account_id, currency, value_date, value FROM r) GROUP BY ALL),
     gaps AS (SELECT *, sum(change) OVER (PARTITION BY account_id, currency ORDER BY day) AS gap FROM days),
     starts AS (SELECT *, gap <> 0 AND coalesce(lag(gap) OVER (PARTITION BY account_id, currency ORDER BY day), 0) = 0 AS starts FROM gaps),
     runs AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY account_id, currency ORDER BY day) AS run FROM starts)
SELECT account_id, currency, min(day) AS broke_on, min(day) FILTER (gap = 0) AS healed_on,
       CAST(max(abs(gap)) AS DECIMAL(29, 2)) AS largest_gap
FROM runs WHERE run > 0 GROUP BY account_id, currency, run
"""

LEDGER_CONTROL_TOTAL_BRIDGE_SQL = f"""
WITH a AS ({LEDGER_OLD_COMPARED_SQL}), b AS ({LEDGER_NEW_COMPARED_SQL}),
     l AS (SELECT * FROM a EXCEPT SELECT * FROM b), r AS (SELECT * FROM b EXCEPT SELECT * FROM a),
     lk AS (SELECT DISTINCT account_id, entry_no, 1 AS here FROM l), rk AS (SELECT DISTINCT account_id, entry_no, 1 AS here FROM r),
     u AS (SELECT *, -1 AS sign FROM a UNION ALL SELECT *, 1 FROM b),
     one AS (SELECT *, 1 AS alone FROM l UNION ALL SELECT *, 1 FROM r),
     told AS (SELECT u.currency, u.amount, u.sign,
                     CASE WHEN one.alone IS NULL THEN 'copies' WHEN lk.here = 1 AND rk.here = 1 THEN 'changed'
                          WHEN u.sign < 0 THEN 'deleted' ELSE 'inserted' END AS cause
              FROM u LEFT JOIN one ON {" AND ".join(f"u.{c} IS NOT DISTINCT FROM one.{c}" for c in (*LEDGER_KEYS, *LEDGER_VALUES))}
              LEFT JOIN lk ON u.account_id IS NOT DISTINCT FROM lk.account_id AND u.entry_no IS NOT DISTINCT FROM lk.entry_no
              LEFT JOIN rk ON u.account_id IS NOT DISTINCT FROM rk.account_id AND u.entry_no IS NOT DISTINCT FROM rk.entry_no)
SELECT currency, cause, CAST(sum(sign) AS BIGINT) AS row_gap, CAST(sum(sign * coalesce(amount, 0)) AS DECIMAL(29, 2)) AS amount_gap
FROM told GROUP BY currency, cause
"""
