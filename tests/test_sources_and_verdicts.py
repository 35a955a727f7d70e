"""Reading, writing, discovery, verdicts and root reconciliation on folders built by the tests."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from snapdiff.operators.diff import diff
from snapdiff.plans.roots import compare_roots, discrepancy_report, invalid_datasets, parse_settings
from snapdiff.plans.incremental import compare_roots_incremental
from snapdiff.plans.verdict import compare_pair
from snapdiff.sources.datasets import classify_listing, pair_datasets, read_dataset
from snapdiff.sources.sinks import read_json, read_partitioned, sample_diff, write_diff_sample, write_json, write_partitioned

KV = "k string, v string"


def frozen(df):
    def plain(v):
        if isinstance(v, (list, tuple)):
            return tuple(plain(x) for x in v)
        return v

    return Counter(plain(r) for r in df.collect())


def _write_text(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def test_read_dataset_treats_empty_folders_as_absent(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    _write_text(tmp_path / "marker_only" / "_SUCCESS", "")
    assert read_dataset(spark, str(tmp_path / "empty")) is None
    assert read_dataset(spark, str(tmp_path / "marker_only")) is None
    assert read_dataset(spark, str(tmp_path / "missing")) is None


def test_read_dataset_keeps_partition_columns(spark, tmp_path):
    path = str(tmp_path / "parted")
    spark.createDataFrame([("a", "1", 202601), ("b", "2", 202602)], "k string, v string, m int").write.partitionBy("m").parquet(path)
    df = read_dataset(spark, path)
    assert df.columns == ["k", "v", "m"] and df.count() == 2


def test_json_round_trip_keeps_microseconds_and_decimals(spark, tmp_path):
    schema = "k string, v timestamp_ntz, a decimal(18,2), t array<string>, o struct<c:string,n:bigint>"
    left = spark.createDataFrame([("a", datetime(2026, 1, 1, 0, 0, 0, 1), Decimal("1.50"), ["x"], ("p", 1))], schema)
    right = spark.createDataFrame([("a", datetime(2026, 1, 1, 0, 0, 0, 2), Decimal("1.50"), ["x", None], (None, 1))], schema)
    d = diff(left, right, ["k"])
    path = str(tmp_path / "json")
    write_json(d, path)
    back = read_json(spark, path, d.schema)
    assert frozen(back) == frozen(d)
    row = back.collect()[0]
    assert row["left_v"] != row["right_v"]


def test_sample_write_fails_on_existing_target_unless_mode_given(spark, tmp_path):
    d = diff(spark.createDataFrame([("a", "1"), ("b", "1")], KV), spark.createDataFrame([("a", "2")], KV), ["k"])
    path = str(tmp_path / "sample")
    write_diff_sample(d, path, ["k"], n=1)
    try:
        write_diff_sample(d, path, ["k"], n=1)
        raised = False
    except Exception:
        raised = True
    assert raised
    write_diff_sample(d, path, ["k"], n=1, mode="overwrite")
    assert read_json(spark, path, d.schema).collect()[0]["k"] == "a"


def test_sample_order_puts_nulls_first(spark):
    d = diff(spark.createDataFrame([(None, "1"), ("b", "1")], KV), spark.createDataFrame([], KV), ["k"])
    assert [r["k"] for r in sample_diff(d, ["k"], n=None).collect()] == [None, "b"]


def test_partitioned_write_overwrite_replaces(spark, tmp_path):
    d = diff(spark.createDataFrame([("a", "1"), ("b", "1")], KV), spark.createDataFrame([("a", "2"), ("c", "1")], KV), ["k"])
    path = str(tmp_path / "by_label")
    write_partitioned(d, path, ["diff_type"], mode="overwrite")
    write_partitioned(d, path, ["diff_type"], mode="overwrite")
    back = read_partitioned(spark, path, d.schema)
    assert back.columns == d.columns
    assert frozen(back) == frozen(d)


def test_listing_classification(spark):
    root_l, root_r = "hdfs://nn/a/", "hdfs://nn/b/"
    entries = [
        ("hdfs://nn/a/ds/part-0.parquet", "left", 10, datetime(2026, 1, 1)),
        ("hdfs://nn/a/ds/_SUCCESS", "left", 0, datetime(2026, 1, 1)),
        ("hdfs://nn/a/ds/.part-0.crc", "left", 1, datetime(2026, 1, 1)),
        ("hdfs://nn/a/ds/_temporary/0/part-1.parquet", "left", 5, datetime(2026, 1, 1)),
        ("hdfs://nn/a/README.txt", "left", 3, datetime(2026, 1, 1)),
        ("hdfs://nn/a/_hidden_ds/part-0.parquet", "left", 3, datetime(2026, 1, 1)),
        ("hdfs://nn/b/DS/m=1/part-0.parquet", "right", 4, datetime(2026, 1, 2)),
        ("hdfs://nn/b/my data.v2/part-0.parquet", "right", 4, datetime(2026, 1, 2)),
        ("hdfs://nn/b/only_marker/_SUCCESS", "right", 0, datetime(2026, 1, 2)),
    ]
    listing = spark.createDataFrame(entries, "path string, side string, size_bytes bigint, modified_at timestamp_ntz")
    reasons = {r["path"].split("/", 3)[3]: r["reason"] for r in classify_listing(listing, root_l, root_r).collect()}
    assert reasons == {
        "a/ds/part-0.parquet": None,
        "a/ds/_SUCCESS": "marker",
        "a/ds/.part-0.crc": "hidden",
        "a/ds/_temporary/0/part-1.parquet": "temporary",
        "a/README.txt": "loose",
        "a/_hidden_ds/part-0.parquet": "temporary",
        "b/DS/m=1/part-0.parquet": None,
        "b/my data.v2/part-0.parquet": None,
        "b/only_marker/_SUCCESS": "marker",
    }
    pairs = {r["dataset"]: (r["in_left"], r["in_right"]) for r in pair_datasets(listing, root_l, root_r).collect()}
    assert pairs == {"ds": (True, False), "DS": (False, True), "my data.v2": (False, True)}


def test_every_verdict(spark, tmp_path):
    left = spark.createDataFrame([("a", "1"), ("a", "1"), ("b", "2")], KV)
    same = spark.createDataFrame([("a", "1"), ("b", "2")], KV)
    other = spark.createDataFrame([("a", "9")], KV)
    assert compare_pair("x", None, None).status == "both_missing"
    assert (compare_pair("x", None, left).status, compare_pair("x", None, left).right_count) == ("left_missing", 3)
    assert compare_pair("x", left, None).left_count == 3
    mismatch = compare_pair("x", left, spark.createDataFrame([("a",)], "k string"), ["k"])
    assert (mismatch.status, mismatch.left_columns, mismatch.right_columns) == ("schema_mismatch", "k::v", "k")
    eq = compare_pair("x", left, same, ["k"])
    assert (eq.status, eq.is_valid, eq.left_count, eq.right_count, eq.diff_count) == ("equal", True, 3, 2, 0)
    path = str(tmp_path / "sample")
    dif = compare_pair("x", left, other, ["k"], sample_path=path)
    assert (dif.status, dif.diff_count, dif.sample_path) == ("different", 2, path)
    assert spark.read.json(path).count() == 2
    bad = compare_pair("x", left, spark.createDataFrame([("a", {"n": {"x": 1}})], "k string, v map<string,map<string,int>>"), ["k"])
    assert bad.status == "failed" and bad.message


def _stage_roots(spark, tmp_path):
    left, right = tmp_path / "left", tmp_path / "right"
    a = spark.createDataFrame([("a", "1"), ("b", "2")], KV)
    a.write.parquet(str(left / "same"))
    a.repartition(2).write.parquet(str(right / "same"))
    a.write.parquet(str(left / "changed"))
    spark.createDataFrame([("a", "1"), ("b", "3")], KV).write.parquet(str(right / "changed"))
    a.write.parquet(str(left / "only_left"))
    a.write.parquet(str(left / "broken"))
    # Deliberately corrupt: made-up text under a Parquet file name, so the read fails.
    _write_text(right / "broken" / "part-0.parquet", "made-up bytes that are not parquet\n")
    spark.createDataFrame([("a",)], "k string").write.parquet(str(right / "drifted"))
    a.write.parquet(str(left / "drifted"))
    (left / "hollow").mkdir()
    (right / "hollow").mkdir()
    _write_text(left / "notes.txt", "loose file\n")
    return left, right


def test_compare_roots_gives_each_dataset_its_verdict(spark, tmp_path):
    left, right = _stage_roots(spark, tmp_path)
    text = f"--firstPath={left} --secondPath={right} --localResultPath={tmp_path}/report --hdfsResultPath={tmp_path}/samples --primaryKeys=k"
    settings = parse_settings(text)
    summary = compare_roots(spark, settings)
    got = {r["dataset"]: r["status"] for r in summary.collect()}
    assert got == {
        "same": "equal", "changed": "different", "only_left": "right_missing",
        "broken": "failed", "drifted": "schema_mismatch",
    }
    report = discrepancy_report(summary).orderBy("position").collect()
    assert [r["dataset"] for r in report] == ["changed", "drifted", "only_left", "broken"]
    lines = spark.read.text(f"{tmp_path}/report").collect()
    assert len(lines) == 4 and lines[0]["value"].startswith("1. changed")
    assert [r["dataset"] for r in invalid_datasets(summary).collect()] == ["broken", "changed", "drifted", "only_left"]
    # A rerun into the same output keeps the finished samples and gives the same summary.
    again = compare_roots(spark, parse_settings(text))
    assert Counter(again.collect()) == Counter(summary.collect())
    assert spark.read.text(f"{tmp_path}/report.1").count() == 4


def test_settings_first_flag_wins():
    s = parse_settings("--firstPath=/a --secondPath=/b --primaryKeys=k1,k2 --primaryKeys=z --excluded=load_.*")
    assert (s.left_root, s.right_root, s.keys, s.exclude_patterns) == ("/a", "/b", ("k1", "k2"), ("load_.*",))


def test_incremental_run_compares_only_changed_datasets(spark, tmp_path):
    left, right = tmp_path / "left", tmp_path / "right"
    a = spark.createDataFrame([("a", "1"), ("b", "2")], KV)
    a.write.parquet(str(left / "one"))
    a.write.parquet(str(right / "one"))
    a.write.parquet(str(left / "two"))
    spark.createDataFrame([("a", "9")], KV).write.parquet(str(right / "two"))
    settings = parse_settings(f"--firstPath={left} --secondPath={right} --hdfsResultPath={tmp_path}/s --primaryKeys=k")
    first = {r["dataset"]: r["status"] for r in compare_roots_incremental(spark, settings, str(tmp_path / "state")).collect()}
    assert first == {"one": "equal", "two": "different"}
    a.write.mode("overwrite").parquet(str(right / "two"))
    second = {r["dataset"]: r["status"] for r in compare_roots_incremental(spark, settings, str(tmp_path / "state")).collect()}
    assert second == {"one": "equal", "two": "equal"}


def test_schema_only_dataset_is_present_with_zero_rows(spark, tmp_path):
    path = str(tmp_path / "zero")
    spark.createDataFrame([], KV).write.parquet(path)
    df = read_dataset(spark, path)
    assert df is not None and df.count() == 0
    v = compare_pair("zero", spark.createDataFrame([("a", "1"), ("a", "1")], KV), df)
    assert (v.status, v.diff_count, v.right_count) == ("different", 1, 0)


def test_exclusion_is_a_projection(spark):
    from snapdiff.operators.columns import exclude_columns

    df = spark.createDataFrame([("a", "1", "x")], "k string, load_ts string, migrated_by string")
    assert exclude_columns(df, ["load_ts", "nope"], [".*_by"]).columns == ["k"]
    assert exclude_columns(df).columns == df.columns


def test_hot_key_sample_matches_plain_key_match(spark, tmp_path):
    left = spark.createDataFrame([("hot", str(i)) for i in range(30)] + [("b", "1")], KV)
    right = spark.createDataFrame([("hot", str(i)) for i in range(20, 60)] + [("c", "1")], KV)
    cold = compare_pair("x", left, right, ["k"], sample_path=str(tmp_path / "cold"), sample_size=None)
    hot = compare_pair("x", left, right, ["k"], sample_path=str(tmp_path / "hot"), sample_size=None, hot_key_pairs=10)
    assert cold.diff_count == hot.diff_count == 20 * 30 + 2
    schema = diff(left, right, ["k"]).schema
    assert frozen(read_json(spark, str(tmp_path / "hot"), schema)) == frozen(read_json(spark, str(tmp_path / "cold"), schema))


def test_dataset_names_with_glob_characters(spark, tmp_path):
    left, right = tmp_path / "left", tmp_path / "right"
    a = spark.createDataFrame([("a", "1")], KV)
    b = spark.createDataFrame([("a", "2")], KV)
    a.write.parquet(str(left / "data[1]"))
    a.write.parquet(str(right / "data[1]"))
    b.write.parquet(str(left / "data1"))
    a.write.parquet(str(right / "data1"))
    got = {r["dataset"]: r["status"] for r in compare_roots(spark, parse_settings(f"--firstPath={left} --secondPath={right}")).collect()}
    assert got == {"data[1]": "equal", "data1": "different"}


def test_sample_of_a_diff_with_map_values(spark, tmp_path):
    schema = "k string, m map<string,int>"
    left = spark.createDataFrame([("a", {"x": 1}), ("b", {"y": 2})], schema)
    right = spark.createDataFrame([("a", {"x": 2})], schema)
    v = compare_pair("maps", left, right, ["k"], sample_path=str(tmp_path / "s"))
    assert (v.status, v.diff_count) == ("different", 2)
    assert [r["k"] for r in sample_diff(diff(left, right, ["k"]), ["k"], n=None).collect()] == ["a", "b"]


def test_command_line_run(spark, tmp_path, capsys):
    from snapdiff.__main__ import main

    left, right = tmp_path / "left", tmp_path / "right"
    a = spark.createDataFrame([("a", "1")], KV)
    a.write.parquet(str(left / "t"))
    a.write.parquet(str(right / "t"))
    assert main([f"--firstPath={left}", f"--secondPath={right}", "--primaryKeys=k"]) == 0
    assert "t\tequal" in capsys.readouterr().out
    spark.createDataFrame([("a", "2")], KV).write.parquet(str(right / "u"))
    a.write.parquet(str(left / "u"))
    assert main([f"--firstPath={left}", f"--secondPath={right}", "--primaryKeys=k"]) == 1


def test_missing_root_is_an_error(spark, tmp_path):
    import pytest

    (tmp_path / "left").mkdir()
    with pytest.raises(Exception):
        compare_roots(spark, parse_settings(f"--firstPath={tmp_path / 'left'} --secondPath={tmp_path / 'nowhere'}"))


def test_rerun_completes_a_sample_cut_short(spark, tmp_path):
    left, right = tmp_path / "left", tmp_path / "right"
    spark.createDataFrame([("a", "1")], KV).write.parquet(str(left / "t"))
    spark.createDataFrame([("a", "2")], KV).write.parquet(str(right / "t"))
    settings = parse_settings(f"--firstPath={left} --secondPath={right} --hdfsResultPath={tmp_path}/samples --primaryKeys=k")
    first = compare_roots(spark, settings).first()["sample_path"]
    # Without its marker the sample looks like one that a stopped run never committed.
    os.remove(f"{first}/_SUCCESS")
    left_over = sorted(os.listdir(first))
    summary = compare_roots(spark, settings).collect()
    assert [(r["dataset"], r["status"], r["sample_path"]) for r in summary] == [("t", "different", f"{first}.1")]
    assert os.path.exists(f"{first}.1/_SUCCESS")
    assert spark.read.json(f"{first}.1").count() == 1
    assert sorted(os.listdir(first)) == left_over


def test_partitions_with_underscores_under_a_root_with_brackets(spark, tmp_path):
    left, right = tmp_path / "g[1]" / "left", tmp_path / "g[1]" / "right"
    rows = spark.createDataFrame([("a", "1", 1), ("b", "2", 2)], "k string, v string, _m int")
    rows.write.partitionBy("_m").parquet(str(left / "t"))
    rows.filter("k = 'a'").write.partitionBy("_m").parquet(str(right / "t"))
    summary = compare_roots(spark, parse_settings([f"--firstPath={left}", f"--secondPath={right}"])).collect()
    assert [(r["dataset"], r["status"], r["diff_count"]) for r in summary] == [("t", "different", 1)]


def test_samples_follow_the_files_and_settings_they_come_from(spark, tmp_path):
    left, right = tmp_path / "left", tmp_path / "right"
    spark.createDataFrame([("a", "1")], KV).write.parquet(str(left / "t"))
    spark.createDataFrame([("a", "2")], KV).write.parquet(str(right / "t"))
    arguments = [f"--firstPath={left}", f"--secondPath={right}", f"--hdfsResultPath={tmp_path}/s", "--primaryKeys=k"]
    first, again = (compare_roots(spark, parse_settings(arguments)).first()["sample_path"] for _ in range(2))
    assert first == again
    other = compare_roots(spark, parse_settings(arguments[:3])).first()["sample_path"]
    spark.createDataFrame([("a", "3")], KV).write.mode("append").parquet(str(right / "t"))
    changed = compare_roots(spark, parse_settings(arguments)).first()["sample_path"]
    assert len({first, other, changed}) == 3
    assert {r["right_v"] for r in spark.read.json(changed).collect()} == {"2", "3"}


def test_an_unreachable_sample_store_fails_datasets_not_the_run(spark, tmp_path):
    for side in ("left", "right"):
        spark.createDataFrame([("a", "1")], KV).write.parquet(str(tmp_path / side / "t"))
    arguments = [f"--firstPath={tmp_path}/left", f"--secondPath={tmp_path}/right", "--hdfsResultPath=nowhere://s"]
    assert [r["status"] for r in compare_roots(spark, parse_settings(arguments)).collect()] == ["failed"]


def test_settings_keep_backslashes_and_reject_unknown_flags():
    s = parse_settings(r"--firstPath='/my data' --secondPath=/b --excluded=tmp_\d+")
    assert (s.left_root, s.exclude_patterns) == ("/my data", (r"tmp_\d+",))
    assert parse_settings(["--firstPath=/my dir", "--secondPath=/b"]).left_root == "/my dir"
    with pytest.raises(ValueError, match="--exclude"):
        parse_settings("--firstPath=/a --secondPath=/b --exclude=x")


def test_incremental_run_compares_again_only_when_files_or_settings_changed(spark, tmp_path, monkeypatch):
    from snapdiff.plans import incremental

    spark.createDataFrame([("a", "1")], KV).write.parquet(str(tmp_path / "left" / "t"))
    spark.createDataFrame([("a", "2")], KV).write.parquet(str(tmp_path / "right" / "t"))
    compared = []
    compare = incremental._compare_dataset
    monkeypatch.setattr(incremental, "_compare_dataset", lambda *a: compared.append(a[2]) or compare(*a))

    def run(*more):
        settings = parse_settings([f"--firstPath={tmp_path}/left", f"--secondPath={tmp_path}/right", *more])
        return compare_roots_incremental(spark, settings, str(tmp_path / "state")).first()["status"]

    assert (run(), run(), compared) == ("different", "different", ["t"])
    assert (run("--excluded=v"), compared) == ("equal", ["t", "t"])


def test_versions_are_found_without_markers_of_the_cluster(spark, tmp_path):
    from snapdiff.sources.versioned import read_current, write_version

    rows = spark.createDataFrame([("a", "1")], KV)
    path = write_version(spark, str(tmp_path / "t"), rows)
    os.remove(f"{path}/_SUCCESS")
    assert read_current(spark, str(tmp_path / "t"), rows.schema).count() == 1
