"""Diff semantics on small tables built here, including odd rows: nulls, repeats, odd names and types."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from snapdiff.operators.diff import SchemaMismatch, diff, multiset_diff, row_membership
from snapdiff.operators.stats import diff_type_counts
from snapdiff.options import DiffOptions


def rows(df):
    def plain(v):
        if isinstance(v, Row):
            return tuple(plain(x) for x in v)
        if isinstance(v, (list, tuple)):
            return tuple(plain(x) for x in v)
        if isinstance(v, dict):
            return tuple(sorted((k, plain(x)) for k, x in v.items()))
        if isinstance(v, float) and math.isnan(v):
            return "NaN"
        return v

    return Counter(plain(r) for r in df.collect())


def labels(df):
    return {r["diff_type"]: r["rows"] for r in diff_type_counts(df).collect()}


def test_duplicate_keys_cancel_equal_rows_first(spark):
    left = spark.createDataFrame([(str(i), str(i)) for i in range(1, 7)], "key string, anyValue string")
    right = spark.createDataFrame(
        [("1", "3"), ("1", "6"), ("2", "2"), ("2", "3"), ("2", "4"), ("6", "6")], "key string, anyValue string"
    )
    d = diff(left, right, ["key"])
    assert rows(d) == Counter(
        {
            ("C", "anyValue", "1", "1", "3"): 1,
            ("C", "anyValue", "1", "1", "6"): 1,
            ("I", "", "2", None, "3"): 1,
            ("I", "", "2", None, "4"): 1,
            ("D", "", "3", "3", None): 1,
            ("D", "", "4", "4", None): 1,
            ("D", "", "5", "5", None): 1,
        }
    )


def _several_values(spark):
    schema = "key string, anotherKey string, anyValue string, anotherValue string"
    left = spark.createDataFrame(
        [
            ("key1", "key2", "value1", "value2"),
            ("key11", "key22", "value11", "value22"),
            ("key111", "key222", "value111", "value222"),
            ("key1111", "key2222", "value1111", "value2222"),
            ("key11111", "key22222", "vale11111", "value22222"),
        ],
        schema,
    )
    right = spark.createDataFrame(
        [
            ("key1", "key2", "value1", "value2"),
            ("key1", "key2", "value11", "value22"),
            ("key1", "key3", "value1", "value2"),
            ("key2", "key1", "value1", "value2"),
            ("key11111", "key22222", "DIFF", "value22222"),
        ],
        schema,
    )
    return left, right


def test_several_value_columns_single_key(spark):
    left, right = _several_values(spark)
    d = diff(left, right, ["key"])
    assert labels(d) == {"I": 3, "D": 3, "C": 1}
    change = d.where("diff_type = 'C'").collect()[0]
    assert change["changed_columns"] == "::anyValue::"
    assert d.columns == [
        "diff_type", "changed_columns", "key", "left_anotherKey", "right_anotherKey",
        "left_anyValue", "right_anyValue", "left_anotherValue", "right_anotherValue",
    ]


def test_several_value_columns_composite_key(spark):
    left, right = _several_values(spark)
    d = diff(left, right, ["key", "anotherKey"])
    assert labels(d) == {"I": 3, "D": 3, "C": 1}
    assert d.where("diff_type = 'C'").collect()[0]["changed_columns"] == "anyValue::"


def test_excluded_columns_present_on_one_side(spark):
    left = spark.createDataFrame(
        [
            ("test1", "any_111", "any_222", "any_333", "any_A"),
            ("test2", "any_444", "any_555", "any_666", "any_B"),
            ("test3", "any_777", "any_888", "any_999", "any_C"),
            ("test6", "SAME_1", "SAME_2", "any_1111", "any_D"),
        ],
        "key string, anyValue string, anotherValue string, ignorableColumn string, ignorable string",
    )
    right = spark.createDataFrame(
        [
            ("test3", "any_6666", "any_7777"),
            ("test3", "any_8888", "any_9999"),
            ("test4", "any_4444", "any_5555"),
            ("test5", "any_2222", "any_3333"),
            ("test6", "SAME_1", "SAME_2"),
        ],
        "key string, anyValue string, anotherValue string",
    )
    d = diff(left, right, ["key"], exclude=["ignorable", "ignorableColumn"])
    assert labels(d) == {"I": 2, "D": 2, "C": 2}
    assert {r["changed_columns"] for r in d.where("diff_type = 'C'").collect()} == {"anyValue::anotherValue"}


KV = "k string, v string"


def test_repeated_rows_are_equal(spark):
    d = diff(spark.createDataFrame([("a", "1"), ("a", "1")], KV), spark.createDataFrame([("a", "1")], KV), ["k"])
    assert d.count() == 0


def test_m_by_n_changes(spark):
    left = spark.createDataFrame([("a", "1"), ("a", "2")], KV)
    right = spark.createDataFrame([("a", "3"), ("a", "4"), ("a", "5")], KV)
    for strategy in ("full_outer", "split", "salted"):
        assert labels(diff(left, right, ["k"], strategy=strategy)) == {"C": 6}


def test_null_keys_match_each_other(spark):
    d = diff(spark.createDataFrame([(None, "1")], KV), spark.createDataFrame([(None, "2")], KV), ["k"])
    assert rows(d) == Counter({("C", "v", None, "1", "2"): 1})


def test_null_differs_from_empty_text(spark):
    d = diff(spark.createDataFrame([("a", None)], KV), spark.createDataFrame([("a", "")], KV), ["k"])
    assert labels(d) == {"C": 1}


def test_all_null_row_is_still_present(spark):
    d = diff(spark.createDataFrame([(None, None)], KV), spark.createDataFrame([], KV), ["k"])
    assert rows(d) == Counter({("D", "", None, None, None): 1})
    d = diff(spark.createDataFrame([(None, "x")], KV), spark.createDataFrame([(None, None)], KV), ["k"])
    assert rows(d) == Counter({("C", "v", None, "x", None): 1})


def test_keyless_diff_has_no_changes(spark):
    d = diff(spark.createDataFrame([("a", "1")], KV), spark.createDataFrame([("a", "2")], KV))
    assert rows(d) == Counter({("D", "", "a", "1"): 1, ("I", "", "a", "2"): 1})


def test_odd_column_names_are_kept(spark):
    schema = "`k.x` string, `v y` string, `w``z` string"
    left = spark.createDataFrame([("a", "1", "p")], schema)
    right = spark.createDataFrame([("a", "2", "p")], schema)
    d = diff(left, right, ["k.x"])
    assert d.columns == ["diff_type", "changed_columns", "k.x", "left_v y", "right_v y", "left_w`z", "right_w`z"]
    assert rows(d) == Counter({("C", "v y::", "a", "1", "2", "p", "p"): 1})


@pytest.mark.parametrize(
    "left_schema,right_schema,keys,kwargs,rule",
    [
        ("k string, v string, v string", "k string, v string, w string", ["k"], {}, "duplicate_columns"),
        ("k string, v string", "k string", ["k"], {}, "column_count"),
        ("k string, v string", "v string, k string", ["k"], {}, "column_names"),
        ("k string, v string", "k string, V string", ["k"], {}, "column_names"),
        ("k string, v string", "k string, v string", ["k"], {"exclude_patterns": [".*"]}, "empty_schema"),
        ("k string, v string", "k string, v string", ["k"], {"exclude": ["k"]}, "missing_keys"),
        ("k string, v string", "k string, v string", ["k", "k"], {}, "missing_keys"),
        ("diff_type string, v string", "diff_type string, v string", ["diff_type"], {}, "reserved_name"),
        ("changed_columns string, v string", "changed_columns string, v string", ["changed_columns"], {}, "reserved_name"),
        ("left_v string, v string", "left_v string, v string", ["left_v"], {}, "reserved_name"),
    ],
)
def test_schema_rules(spark, left_schema, right_schema, keys, kwargs, rule):
    left = spark.createDataFrame([], left_schema)
    right = spark.createDataFrame([], right_schema)
    with pytest.raises(SchemaMismatch) as raised:
        diff(left, right, keys, **kwargs)
    assert raised.value.check.rule == rule


def test_patterns_match_whole_names(spark):
    schema = "k string, ts string, ts_load string"
    left = spark.createDataFrame([("a", "1", "x")], schema)
    right = spark.createDataFrame([("a", "2", "y")], schema)
    d = diff(left, right, ["k"], exclude_patterns=["ts"])
    assert d.columns == ["diff_type", "changed_columns", "k", "left_ts_load", "right_ts_load"]


def test_int_against_long_is_equal(spark):
    d = diff(spark.createDataFrame([("a", 1)], "k string, v int"), spark.createDataFrame([("a", 1)], "k string, v long"), ["k"])
    assert d.count() == 0


def test_text_against_number_compares_as_text(spark):
    d = diff(spark.createDataFrame([("a", "01")], "k string, v string"), spark.createDataFrame([("a", 1)], "k string, v int"), ["k"])
    assert rows(d) == Counter({("C", "v", "a", "01", "1"): 1})


def test_nan_and_signed_zero_are_equal(spark):
    schema = "k string, v double"
    left = spark.createDataFrame([("a", float("nan")), ("b", -0.0)], schema)
    right = spark.createDataFrame([("a", float("nan")), ("b", 0.0)], schema)
    assert diff(left, right, ["k"]).count() == 0


def test_maps_compare_by_entries(spark):
    schema = "k string, v map<string,int>"
    left = spark.createDataFrame([("a", {"x": 1, "y": 2}), ("b", {"x": 1})], schema)
    right = spark.createDataFrame([("a", {"y": 2, "x": 1}), ("b", {"x": 2})], schema)
    d = diff(left, right, ["k"])
    out = d.collect()
    assert len(out) == 1 and out[0]["k"] == "b" and out[0]["diff_type"] == "C"
    assert out[0]["left_v"] == {"x": 1} and out[0]["right_v"] == {"x": 2}


def test_microsecond_apart_timestamps_differ(spark):
    schema = "k string, v timestamp_ntz"
    left = spark.createDataFrame([("a", datetime(2026, 1, 1, 0, 0, 0, 1))], schema)
    right = spark.createDataFrame([("a", datetime(2026, 1, 1, 0, 0, 0, 2))], schema)
    assert labels(diff(left, right, ["k"])) == {"C": 1}


def test_arrays_and_structs_compare_element_by_element(spark):
    schema = "k string, tags array<string>, o struct<c:string,n:long>"
    left = spark.createDataFrame([("a", ["x", None], ("p", None)), ("b", ["x"], ("p", 1))], schema)
    right = spark.createDataFrame([("a", [None, "x"], ("p", None)), ("b", ["x"], (None, 1))], schema)
    got = {r["k"]: r["changed_columns"] for r in diff(left, right, ["k"]).collect()}
    assert got == {"a": "tags::", "b": "::o"}


def test_custom_names_and_labels(spark):
    options = DiffOptions("op", "changed", "old", "new", "insert", "delete", "update")
    left = spark.createDataFrame([("a", "1"), ("b", "1")], KV)
    right = spark.createDataFrame([("a", "2"), ("c", "1")], KV)
    d = diff(left, right, ["k"], options=options)
    assert d.columns == ["op", "changed", "k", "old_v", "new_v"]
    assert {r["op"] for r in d.collect()} == {"insert", "delete", "update"}


def _random_table(spark, seed: int, n: int = 300):
    import random

    rnd = random.Random(seed)
    data = []
    for _ in range(n):
        k = rnd.choice([None, *range(20)])
        v = rnd.choice([None, "a", "b", "c"])
        w = rnd.choice([None, 1.5, float("nan"), 0.0, -0.0])
        data.append((k, v, w))
    return spark.createDataFrame(data, "k int, v string, w double")


def test_self_diff_is_empty(spark):
    t = _random_table(spark, 1)
    assert diff(t, t, ["k"]).count() == 0


def test_swapping_sides_swaps_inserts_and_deletes(spark):
    a, b = _random_table(spark, 2), _random_table(spark, 3)
    ab, ba = labels(diff(a, b, ["k"])), labels(diff(b, a, ["k"]))
    assert ab.get("I", 0) == ba.get("D", 0) and ab.get("D", 0) == ba.get("I", 0) and ab.get("C", 0) == ba.get("C", 0)


def test_repeating_or_repartitioning_rows_changes_nothing(spark):
    a, b = _random_table(spark, 4), _random_table(spark, 5)
    base = rows(diff(a, b, ["k"]))
    assert rows(diff(a.union(a).repartition(7), b.repartition(3, "v"), ["k"])) == base


def test_strategies_agree(spark):
    from snapdiff.operators.diff import diff_from_unmatched, prepare, unmatched

    a, b = _random_table(spark, 6), _random_table(spark, 7)
    base = rows(diff(a, b, ["k"], strategy="full_outer"))
    assert rows(diff(a, b, ["k"], strategy="split")) == base
    cmp = prepare(a, b, ["k"])
    # A tiny threshold makes most keys hot, so salting is exercised on every key shape, nulls included.
    assert rows(diff_from_unmatched(cmp, unmatched(cmp), "salted", hot_pairs=1)) == base
    assert rows(diff_from_unmatched(cmp, unmatched(cmp), "salted", hot_pairs=3)) == base


@pytest.mark.parametrize("n_left, n_right", [(1, 5000), (5000, 1), (5000, 0), (0, 5000), (90, 70)])
def test_a_hot_key_is_spread_over_salts(spark, n_left, n_right):
    from snapdiff.operators.diff import diff_from_unmatched, hot_keys, prepare, unmatched

    def side(n, name):
        hot = spark.range(n).selectExpr("cast(null as string) as k", f"concat('{name}', id) as v")
        return hot.union(spark.createDataFrame([("a", name)], KV))

    cmp = prepare(side(n_left, "l"), side(n_right, "r"), ["k"])
    found = hot_keys(cmp, unmatched(cmp), 500).collect()
    assert len(found) == 1 and found[0]["_salts"] >= 10
    salted = diff_from_unmatched(cmp, unmatched(cmp), hot_pairs=500)
    assert rows(salted) == rows(diff_from_unmatched(cmp, unmatched(cmp), "full_outer"))


def test_counting_labels_needs_no_join(spark):
    from snapdiff.operators.diff import prepare
    from snapdiff.operators.stats import keyed_type_counts

    a, b = _random_table(spark, 21), _random_table(spark, 22)
    counts = keyed_type_counts(prepare(a, b, ["k"]))
    assert {r["diff_type"]: r["rows"] for r in counts.collect()} == labels(diff(a, b, ["k"]))
    assert "Join" not in counts._jdf.queryExecution().executedPlan().toString()
    assert keyed_type_counts(prepare(a, a, ["k"])).count() == 0


def test_diff_matches_brute_force(spark):
    a, b = _random_table(spark, 8, 120), _random_table(spark, 9, 120)

    def norm(t):
        return tuple("NaN" if isinstance(x, float) and math.isnan(x) else (0.0 if x == 0 and isinstance(x, float) else x) for x in t)

    la = {norm(tuple(r)) for r in a.collect()}
    lb = {norm(tuple(r)) for r in b.collect()}
    lo, ro = la - lb, lb - la
    expected = Counter()
    for l in lo:
        partners = [r for r in ro if r[0] == l[0]]
        if not partners:
            expected[("D", l[0])] += 1
        for r in partners:
            expected[("C", l[0])] += 1
    for r in ro:
        if not any(l[0] == r[0] for l in lo):
            expected[("I", r[0])] += 1
    got = Counter((r["diff_type"], r["k"]) for r in diff(a, b, ["k"]).collect())
    assert got == expected


def test_membership_and_copy_counts(spark):
    left = spark.createDataFrame([("a", "1"), ("a", "1"), ("b", "1")], KV)
    right = spark.createDataFrame([("a", "1"), ("c", "1"), ("c", "1")], KV)
    assert rows(row_membership(left, right)) == Counter({("a", "1", "both"): 1, ("b", "1", "left"): 1, ("c", "1", "right"): 1})
    assert rows(multiset_diff(left, right)) == Counter({("a", "1", 2, 1): 1, ("b", "1", 1, 0): 1, ("c", "1", 0, 2): 1})


def test_diff_reads_only_compared_columns(spark, tmp_path):
    path = str(tmp_path / "wide")
    spark.createDataFrame([("a", "1", "big")], "k string, v string, blob string").write.parquet(path)
    t = spark.read.parquet(path)
    plan = diff(t, t, ["k"], exclude=["blob"], strategy="salted")._jdf.queryExecution().executedPlan().toString()
    assert "blob" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_null_key_rows_keep_their_values(spark):
    d = diff(spark.createDataFrame([(None, "1")], KV), spark.createDataFrame([], KV), ["k"])
    assert d.select(F.col("left_v")).collect()[0][0] == "1"


def test_fingerprint_membership_matches_exact(spark):
    for seed in (11, 12, 13):
        a, b = _random_table(spark, seed), _random_table(spark, seed + 100)
        assert rows(diff(a, b, ["k"], membership_method="fingerprint")) == rows(diff(a, b, ["k"]))
        assert rows(diff(a, b, membership_method="fingerprint")) == rows(diff(a, b))


def test_fingerprint_membership_tells_null_positions_apart(spark):
    schema = "k string, tags array<string>, o struct<c:string,n:long>, x string, y string"
    left = spark.createDataFrame([("a", ["x", None], ("p", None), None, "5")], schema)
    right = spark.createDataFrame([("a", [None, "x"], (None, None), "5", None)], schema)
    d = diff(left, right, ["k"], membership_method="fingerprint").collect()
    assert len(d) == 1 and d[0]["changed_columns"] == "tags::o::x::y"


def test_fingerprint_membership_shuffles_only_hashes(spark, tmp_path):
    path = str(tmp_path / "wide")
    spark.createDataFrame([("a", "1", "long text " * 50)], "k string, v string, memo string").write.parquet(path)
    t = spark.read.parquet(path)
    plan = diff(t, t, ["k"], membership_method="fingerprint", strategy="salted")._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_h1" in plan


def test_single_names_may_be_plain_strings(spark):
    left = spark.createDataFrame([("a", "1", "x")], "k string, v string, load_ts string")
    right = spark.createDataFrame([("a", "2", "y")], "k string, v string, load_ts string")
    d = diff(left, right, "k", exclude="load_ts")
    assert d.columns == ["diff_type", "changed_columns", "k", "left_v", "right_v"]


def test_stored_diff_equals_the_lazy_ones(spark):
    a, b = _random_table(spark, 31), _random_table(spark, 32)
    base = rows(diff(a, b, ["k"], strategy="full_outer"))
    stored = diff(a, b, ["k"])
    assert rows(stored) == base and rows(diff(a, b, ["k"], strategy="salted")) == base
    assert stored.exceptAll(diff(a, b, ["k"])).count() == 0
    void = a.withColumn("nothing", F.lit(None))
    assert rows(diff(void, void.limit(0), ["k"]).drop("left_nothing", "right_nothing")) == rows(diff(a, a.limit(0), ["k"]))


def test_a_sample_matches_only_its_first_keys(spark):
    from snapdiff.operators.diff import diff_from_unmatched, first_keys, prepare, unmatched
    from snapdiff.sources.sinks import sample_diff

    left = spark.range(500).selectExpr("if(id = 7, null, cast(id as string)) as k", "cast(id % 5 as string) as v")
    right = left.withColumn("v", F.concat("v", F.lit("!"))).unionByName(left.limit(40).withColumn("v", F.lit("more")))
    cmp = prepare(left, right, ["k"])
    few = first_keys(cmp, unmatched(cmp), 20)
    assert few.select("c0").distinct().count() == 20
    got = sample_diff(diff_from_unmatched(cmp, few), ["k"], 20).collect()
    assert got == sample_diff(diff(left, right, ["k"]), ["k"], 20).collect() and got[0]["k"] is None
