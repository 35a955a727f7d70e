"""Partner, reading and rate jobs checked row for row against their reference SQL."""

import pytest

from snapdiff.jobs import partners, rates, readings

from conftest import assert_same_rows

CASES = [
    (partners, "partners_diff", "PARTNERS_DIFF_SQL"),
    (partners, "partners_diff_type_counts", "PARTNERS_DIFF_TYPE_COUNTS_SQL"),
    (partners, "partners_key_status", "PARTNERS_KEY_STATUS_SQL"),
    (partners, "partners_changed_column_frequency", "PARTNERS_CHANGED_COLUMN_FREQUENCY_SQL"),
    (partners, "partners_diff_normalized", "PARTNERS_DIFF_NORMALIZED_SQL"),
    (partners, "partners_key_variants", "PARTNERS_KEY_VARIANTS_SQL"),
    (readings, "readings_diff_keyless", "READINGS_DIFF_KEYLESS_SQL"),
    (readings, "readings_diff_type_counts", "READINGS_DIFF_TYPE_COUNTS_SQL"),
    (readings, "readings_multiset_diff", "READINGS_MULTISET_DIFF_SQL"),
    (readings, "readings_duplicate_rows", "READINGS_DUPLICATE_ROWS_SQL"),
    (readings, "readings_meter_drift", "READINGS_METER_DRIFT_SQL"),
    (rates, "rates_diff_aligned", "RATES_DIFF_ALIGNED_SQL"),
    (readings, "readings_estimate_replacements", "READINGS_ESTIMATE_REPLACEMENTS_SQL"),
    (partners, "partners_timestamp_only_changes", "PARTNERS_TIMESTAMP_ONLY_CHANGES_SQL"),
    (readings, "readings_backfilled_readings", "READINGS_BACKFILLED_READINGS_SQL"),
    (partners, "partners_contact_changes", "PARTNERS_CONTACT_CHANGES_SQL"),
    (partners, "partners_history", "PARTNERS_HISTORY_SQL"),
    (partners, "partners_rekeyed_rows", "PARTNERS_REKEYED_ROWS_SQL"),
]


@pytest.mark.parametrize("module,job,sql", CASES, ids=[c[1] for c in CASES])
def test_job_matches_reference_sql(spark, tables_dir, duck, module, job, sql):
    df = getattr(module, job)(spark, tables_dir)
    assert_same_rows(df, duck, getattr(module, sql))


def test_partner_changes_long_has_one_row_per_changed_name(spark, tables_dir):
    d = partners.partners_diff(spark, tables_dir)
    names = sum(
        len([s for s in r.changed_columns.split("::") if s])
        for r in d.where("diff_type = 'C'").select("changed_columns").collect()
    )
    long = partners.partners_changes_long(spark, tables_dir)
    assert long.count() == names
    assert long.columns == ["partner_code", "market", "column_name", "left_value", "right_value"]


def test_changes_long_handles_maps(spark):
    from snapdiff.operators.diff import diff

    schema = "k string, m map<string,int>, v string"
    left = spark.createDataFrame([("a", {"x": 1, "y": 2}, "p")], schema)
    right = spark.createDataFrame([("a", {"y": 2, "x": 3}, "p")], schema)
    rows = partners.changes_long(diff(left, right, ["k"]), ["k"], ["m", "v"]).collect()
    assert [(r["column_name"], r["left_value"], r["right_value"]) for r in rows] == [("m", '{"x":1,"y":2}', '{"x":3,"y":2}')]
