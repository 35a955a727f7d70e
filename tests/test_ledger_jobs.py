"""Ledger jobs checked row for row against their reference SQL."""

import pytest

from snapdiff.jobs import ledger

from conftest import assert_same_rows

CASES = [
    ("ledger_diff", "LEDGER_DIFF_SQL"),
    ("ledger_diff_custom_names", "LEDGER_DIFF_CUSTOM_NAMES_SQL"),
    ("ledger_diff_financial_columns", "LEDGER_DIFF_FINANCIAL_COLUMNS_SQL"),
    ("ledger_diff_type_counts", "LEDGER_DIFF_TYPE_COUNTS_SQL"),
    ("ledger_row_membership", "LEDGER_ROW_MEMBERSHIP_SQL"),
    ("ledger_key_status", "LEDGER_KEY_STATUS_SQL"),
    ("ledger_key_match_counts", "LEDGER_KEY_MATCH_COUNTS_SQL"),
    ("ledger_comparison_counts", "LEDGER_COMPARISON_COUNTS_SQL"),
    ("ledger_keyless_counts", "LEDGER_KEYLESS_COUNTS_SQL"),
    ("ledger_multiset_diff", "LEDGER_MULTISET_DIFF_SQL"),
    ("ledger_duplicate_keys", "LEDGER_DUPLICATE_KEYS_SQL"),
    ("ledger_null_key_counts", "LEDGER_NULL_KEY_COUNTS_SQL"),
    ("ledger_control_totals", "LEDGER_CONTROL_TOTALS_SQL"),
    ("ledger_daily_counts", "LEDGER_DAILY_COUNTS_SQL"),
    ("ledger_changed_column_frequency", "LEDGER_CHANGED_COLUMN_FREQUENCY_SQL"),
    ("ledger_diff_by_account", "LEDGER_DIFF_BY_ACCOUNT_SQL"),
    ("ledger_diff_by_booked_date", "LEDGER_DIFF_BY_BOOKED_DATE_SQL"),
    ("ledger_status_transitions", "LEDGER_STATUS_TRANSITIONS_SQL"),
    ("ledger_amount_drift_by_currency", "LEDGER_AMOUNT_DRIFT_BY_CURRENCY_SQL"),
    ("ledger_exclude_columns", "LEDGER_EXCLUDE_COLUMNS_SQL"),
    ("ledger_column_profile", "LEDGER_COLUMN_PROFILE_SQL"),
    ("ledger_bisect_differences", "LEDGER_BISECT_DIFFERENCES_SQL"),
    ("ledger_value_date_shifts", "LEDGER_VALUE_DATE_SHIFTS_SQL"),
    ("ledger_hot_key_pairs", "LEDGER_HOT_KEY_PAIRS_SQL"),
    ("ledger_difference_drivers", "LEDGER_DIFFERENCE_DRIVERS_SQL"),
    ("ledger_consistent_recodings", "LEDGER_CONSISTENT_RECODINGS_SQL"),
    ("ledger_balance_breaks", "LEDGER_BALANCE_BREAKS_SQL"),
    ("ledger_control_total_bridge", "LEDGER_CONTROL_TOTAL_BRIDGE_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_job_matches_reference_sql(spark, tables_dir, duck, job, sql):
    df = getattr(ledger, job)(spark, tables_dir)
    assert_same_rows(df, duck, getattr(ledger, sql))


def test_normalized_text_diff(spark, tables_dir, duck):
    assert_same_rows(ledger.ledger_diff_normalized_text(spark, tables_dir), duck, ledger.LEDGER_DIFF_NORMALIZED_TEXT_SQL)


def test_backdated_inserts(spark, tables_dir, duck):
    assert_same_rows(ledger.ledger_backdated_inserts(spark, tables_dir), duck, ledger.LEDGER_BACKDATED_INSERTS_SQL)
