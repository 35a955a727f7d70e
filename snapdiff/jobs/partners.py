"""Reconciliation jobs over the partner master snapshots (``partners_old`` against ``partners_new``).

The key ``(partner_code, market)`` is exact text and may hold a null market;
values include doubles with NaN and signed zeros, arrays and structs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdiff.functions.comparable import comparable_form, same_value
from snapdiff.jobs.tables import keyed_diff_sql, read_table
from snapdiff.operators import stats
from snapdiff.operators.diff import diff, prepare
from snapdiff.operators.history import load_snapshot, read_history
from snapdiff.operators.keys import minimal_keys
from snapdiff.operators.link import Field, link_records, text_words
from snapdiff.session import scratch_path

PARTNER_KEYS = ("partner_code", "market")
PARTNER_VALUES = ("legal_name", "tier", "credit_limit", "opened_on", "contacts", "address", "updated_at")


def partners_pair(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The old and new partner snapshots."""
    return read_table(spark, tables_dir, "partners_old"), read_table(spark, tables_dir, "partners_new")


def normalized_code(code: Column) -> Column:
    """Partner code without leading and trailing white space, upper-cased."""
    return F.upper(F.regexp_replace(code, r"^\s+|\s+$", ""))


def partners_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed diff of the partner snapshots on the composite text key."""
    left, right = partners_pair(spark, tables_dir)
    return diff(left, right, PARTNER_KEYS)


def partners_minimal_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every smallest set of columns that tells all partner rows apart in both snapshots."""
    return minimal_keys(partners_pair(spark, tables_dir))


def partners_link_without_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which old partner is which new one, by name, address and contacts alone.

    For a new system that issues codes of its own: one row per linked pair, with
    the code and market that either side uses and how well the two agree.
    """
    left, right = partners_pair(spark, tables_dir)
    contacts = F.array_distinct(F.transform(F.filter("contacts", lambda c: c.isNotNull()), F.lower))
    address = F.concat_ws(" ", "address.street", "address.city", "address.postcode")
    fields = [
        Field("name", text_words(F.col("legal_name")), 2.0), Field("address", text_words(address), 1.0),
        Field("contacts", contacts, 1.0),
    ]
    name = F.concat_ws(" ", F.array_sort(text_words(F.col("legal_name"))))
    street = F.lower(F.concat(F.col("address.street"), F.lit(" "), F.col("address.postcode")))
    found = link_records(left, right, ["partner_code", "market"], fields, [contacts, F.array(name), F.array(street)])
    return found.select(
        F.col("left_id.partner_code").alias("left_code"), F.col("left_id.market").alias("left_market"),
        F.col("right_id.partner_code").alias("right_code"), F.col("right_id.market").alias("right_market"), "score",
    )


def partners_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both partner snapshots loaded into a new history table: each version of a row with its validity."""
    table = scratch_path(spark, "partners-history")
    for snapshot, day in zip(partners_pair(spark, tables_dir), (date(2026, 7, 1), date(2026, 7, 2))):
        load_snapshot(spark, table, snapshot, day)
    return read_history(spark, table)


def partners_rekeyed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partners that the diff reports as deleted and inserted although only their key was corrected.

    Such rows agree in everything but the key and updated_at, which a correction moves.
    """
    found = partners_diff(spark, tables_dir)

    def side(label: str, name: str) -> DataFrame:
        keys = [F.col(key).alias(f"{name}_{key}") for key in PARTNER_KEYS]
        return found.where(F.col("diff_type") == label).select(*keys, *[f"{name}_{value}" for value in PARTNER_VALUES])

    same = F.lit(True)
    for value in PARTNER_VALUES:
        if value != "updated_at":
            same &= same_value(F.col(f"left_{value}"), F.col(f"right_{value}"))
    return side("D", "left").join(side("I", "right"), same).select(
        "left_partner_code", "left_market", "right_partner_code", "right_market", "left_updated_at", "right_updated_at"
    )


def partners_diff_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner diff rows per change label."""
    left, right = partners_pair(spark, tables_dir)
    return stats.keyed_type_counts(prepare(left, right, PARTNER_KEYS))


def partners_key_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every partner key as inserted, deleted, same or changed."""
    left, right = partners_pair(spark, tables_dir)
    return stats.key_status(prepare(left, right, PARTNER_KEYS))


def partners_changed_column_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each value column changed among the changed partner rows."""
    return stats.changed_column_frequency(partners_diff(spark, tables_dir), PARTNER_VALUES)


def _as_text(column: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)):
        return F.to_json(column, {"ignoreNullFields": "false"})
    return column.cast("string")


def changes_long(diff_df: DataFrame, keys, values, change_label: str = "C") -> DataFrame:
    """One row per changed column of each change row, with both values as text.

    Complex values are rendered as JSON (null fields kept), atomic values by
    their string cast; a null value stays null.
    """
    types = {f.name: f.dataType for f in diff_df.schema.fields}
    entries = F.array(
        *[
            F.struct(
                F.lit(v).alias("column_name"),
                _as_text(F.col(f"left_{v}"), types[f"left_{v}"]).alias("left_value"),
                _as_text(F.col(f"right_{v}"), types[f"right_{v}"]).alias("right_value"),
                (
                    ~same_value(
                        comparable_form(F.col(f"left_{v}"), types[f"left_{v}"]),
                        comparable_form(F.col(f"right_{v}"), types[f"right_{v}"]),
                    )
                ).alias("_changed"),
            )
            for v in values
        ]
    )
    changes = diff_df.where(F.col("diff_type") == change_label).select(*keys, F.inline(entries))
    return changes.where("_changed").drop("_changed")


def partners_changes_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-format review of partner changes: one row per changed column."""
    return changes_long(partners_diff(spark, tables_dir), PARTNER_KEYS, PARTNER_VALUES)


def partners_timestamp_only_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner changes in which only ``updated_at`` differs, by how far the timestamp moved.

    ``shift`` is ``1us``, ``under_1s``, ``under_1d`` or ``1d_or_more`` (absolute
    difference); such rows are often export artefacts rather than edits.
    """
    d = partners_diff(spark, tables_dir)
    only_ts = d.where(
        (F.col("diff_type") == "C") & (F.col("changed_columns") == "::" * (len(PARTNER_VALUES) - 1) + "updated_at")
    )
    micros = F.abs(F.timestamp_diff("MICROSECOND", F.col("left_updated_at"), F.col("right_updated_at")))
    shift = (
        F.when(micros <= 1, F.lit("1us"))
        .when(micros < 1_000_000, F.lit("under_1s"))
        .when(micros < 86_400_000_000, F.lit("under_1d"))
        .otherwise(F.lit("1d_or_more"))
    )
    return only_ts.groupBy(shift.alias("shift")).agg(F.count(F.lit(1)).alias("rows"))


def partners_contact_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per changed partner row whose contacts differ: the addresses added and removed.

    ``added`` holds addresses in the new list but not the old one, ``removed``
    the reverse (distinct, in list order). A null list counts as empty, and a
    change of order alone gives two empty lists.
    """
    d = partners_diff(spark, tables_dir)
    changed = d.where((F.col("diff_type") == "C") & ~F.col("left_contacts").eqNullSafe(F.col("right_contacts")))
    empty = F.array().cast("array<string>")
    old, new = F.coalesce(F.col("left_contacts"), empty), F.coalesce(F.col("right_contacts"), empty)
    return changed.select(
        *PARTNER_KEYS,
        F.array_except(new, old).alias("added"),
        F.array_except(old, new).alias("removed"),
    )


def partners_diff_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner diff after folding case and space variants of the code together."""
    left, right = partners_pair(spark, tables_dir)
    left = left.withColumn("partner_code", normalized_code(F.col("partner_code")))
    right = right.withColumn("partner_code", normalized_code(F.col("partner_code")))
    return diff(left, right, PARTNER_KEYS)


def partners_key_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner keys written in several raw variants within one snapshot."""
    left, right = partners_pair(spark, tables_dir)
    both = stats.tag_sides(left, right, ["partner_code", "market"])
    with_norm = both.withColumn("norm_code", normalized_code(F.col("partner_code")))
    per_code = with_norm.groupBy(stats.SIDE, "norm_code", "market", "partner_code").agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_code.groupBy(stats.SIDE, "norm_code", "market").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("_n").alias("rows")
    )
    return per_key.where(F.col("variants") >= 2)


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.

PARTNERS_DIFF_SQL = keyed_diff_sql("SELECT * FROM partners_old", "SELECT * FROM partners_new", PARTNER_KEYS, PARTNER_VALUES)

PARTNERS_DIFF_TYPE_COUNTS_SQL = f"SELECT diff_type, count(*) AS rows FROM ({PARTNERS_DIFF_SQL}) GROUP BY diff_type"

PARTNERS_KEY_STATUS_SQL = """
WITH a AS (SELECT * FROM partners_old), b AS (SELECT * FROM partners_new),
     m AS (SELECT *, 'both' AS side FROM (SELECT * FROM a INTERSECT SELECT * FROM b)
           UNION ALL SELECT *, 'left' FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
           UNION ALL SELECT *, 'right' FROM (SELECT * FROM b EXCEPT SELECT * FROM a))
SELECT partner_code, market,
       CASE WHEN count(*) FILTER (WHERE side IN ('both', 'left')) = 0 THEN 'inserted'
            WHEN count(*) FILTER (WHERE side IN ('both', 'right')) = 0 THEN 'deleted'
            WHEN count(*) FILTER (WHERE side <> 'both') > 0 THEN 'changed'
            ELSE 'same' END AS status
FROM m GROUP BY partner_code, market
"""

PARTNERS_CHANGED_COLUMN_FREQUENCY_SQL = f"""
WITH c AS (SELECT string_split(changed_columns, '::') AS slots FROM ({PARTNERS_DIFF_SQL}) WHERE diff_type = 'C'),
     cols AS (SELECT * FROM (VALUES (1, 'legal_name'), (2, 'tier'), (3, 'credit_limit'), (4, 'opened_on'),
                                    (5, 'contacts'), (6, 'address'), (7, 'updated_at')) t(position, column_name))
SELECT position, column_name, (SELECT count(*) FROM c WHERE c.slots[cols.position] = cols.column_name) AS changed_rows
FROM cols
"""

_NORMALIZED_PARTNERS = (
    "SELECT upper(regexp_replace(partner_code, '^\\s+|\\s+$', '', 'g')) AS partner_code, market, legal_name, tier, "
    "credit_limit, opened_on, contacts, address, updated_at FROM {table}"
)

PARTNERS_DIFF_NORMALIZED_SQL = keyed_diff_sql(
    _NORMALIZED_PARTNERS.format(table="partners_old"),
    _NORMALIZED_PARTNERS.format(table="partners_new"),
    PARTNER_KEYS,
    PARTNER_VALUES,
)

PARTNERS_KEY_VARIANTS_SQL = """
WITH u AS (SELECT 'left' AS side, partner_code, market FROM partners_old
           UNION ALL SELECT 'right', partner_code, market FROM partners_new)
SELECT side, upper(regexp_replace(partner_code, '^\\s+|\\s+$', '', 'g')) AS norm_code, market,
       count(DISTINCT partner_code) AS variants, count(*) AS rows
FROM u GROUP BY 1, 2, 3 HAVING count(DISTINCT partner_code) >= 2
"""

PARTNERS_TIMESTAMP_ONLY_CHANGES_SQL = f"""
WITH c AS (SELECT abs(epoch_us(right_updated_at) - epoch_us(left_updated_at)) AS us
           FROM ({PARTNERS_DIFF_SQL})
           WHERE diff_type = 'C' AND changed_columns = '::::::::::::updated_at')
SELECT CASE WHEN us <= 1 THEN '1us' WHEN us < 1000000 THEN 'under_1s'
            WHEN us < 86400000000 THEN 'under_1d' ELSE '1d_or_more' END AS shift,
       count(*) AS rows
FROM c GROUP BY 1
"""

PARTNERS_CONTACT_CHANGES_SQL = f"""
WITH c AS (SELECT partner_code, market, coalesce(left_contacts, []) AS o, coalesce(right_contacts, []) AS n
           FROM ({PARTNERS_DIFF_SQL})
           WHERE diff_type = 'C' AND left_contacts IS DISTINCT FROM right_contacts)
SELECT partner_code, market,
       list_filter(n, lambda x, i: list_position(n, x) = i AND NOT list_contains(o, x)) AS added,
       list_filter(o, lambda x, i: list_position(o, x) = i AND NOT list_contains(n, x)) AS removed
FROM c
"""

_PARTNER_COLUMNS = ", ".join((*PARTNER_KEYS, *PARTNER_VALUES))

PARTNERS_HISTORY_SQL = f"""
SELECT {_PARTNER_COLUMNS}, DATE '2026-07-01' AS valid_from, DATE '2026-07-02' AS valid_to
FROM (SELECT {_PARTNER_COLUMNS} FROM partners_old EXCEPT SELECT {_PARTNER_COLUMNS} FROM partners_new)
UNION ALL
SELECT {_PARTNER_COLUMNS}, DATE '2026-07-01', NULL
FROM (SELECT {_PARTNER_COLUMNS} FROM partners_old INTERSECT SELECT {_PARTNER_COLUMNS} FROM partners_new)
UNION ALL
SELECT {_PARTNER_COLUMNS}, DATE '2026-07-02', NULL
FROM (SELECT {_PARTNER_COLUMNS} FROM partners_new EXCEPT SELECT {_PARTNER_COLUMNS} FROM partners_old)
"""

PARTNERS_REKEYED_ROWS_SQL = f"""
WITH d AS ({PARTNERS_DIFF_SQL})
SELECT a.partner_code AS left_partner_code, a.market AS left_market, b.partner_code AS right_partner_code,
       b.market AS right_market, a.left_updated_at, b.right_updated_at
FROM d a JOIN d b ON a.diff_type = 'D' AND b.diff_type = 'I'
     AND {" AND ".join(f"a.left_{v} IS NOT DISTINCT FROM b.right_{v}" for v in PARTNER_VALUES if v != "updated_at")}
"""
