"""Streaming restarts, merging a diff forward, fingerprint bisection and the estimators."""

from __future__ import annotations

import math
import random
from collections import Counter

from pyspark.sql import Row
from pyspark.sql import functions as F

from snapdiff.operators import approx, stats
from snapdiff.operators.bisect import bisect_differences
from snapdiff.operators.diff import diff, prepare, row_membership
from snapdiff.operators.patch import apply_diff, merge_diff
from snapdiff.sources.versioned import write_version
from snapdiff.streaming.jobs import stream_control_totals, stream_diff, stream_membership, stream_upsert
from snapdiff.streaming.membership_state import arrived_path

SCHEMA = "k int, e bigint, v string, w double"


def plain(df):
    def p(v):
        if isinstance(v, Row):
            return tuple(p(x) for x in v)
        if isinstance(v, (list, tuple)):
            return tuple(p(x) for x in v)
        if isinstance(v, float) and math.isnan(v):
            return "NaN"
        return v

    return Counter(p(r) for r in df.collect())


def table(spark, seed, n=400):
    rnd = random.Random(seed)
    rows = [
        (rnd.choice([None, *range(30)]), rnd.choice([None, 1, 2]), rnd.choice([None, "a", "b"]), rnd.choice([None, 1.0, float("nan")]))
        for _ in range(n)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def write_in_parts(df, folder, parts):
    """Write ``df`` into ``folder`` as ``parts`` separate appends, returning the part frames."""
    pieces = df.randomSplit([1.0] * parts, seed=3)
    for p in pieces:
        p.coalesce(1).write.mode("append").parquet(folder)
    return pieces


def test_stream_diff_survives_restart(spark, tmp_path):
    left, right = table(spark, 1), table(spark, 2)
    right.cache()
    expected = plain(diff(left, right, ["k", "e"]))
    old, new, work = str(tmp_path / "old"), str(tmp_path / "in"), str(tmp_path / "work")
    left.write.parquet(old)
    pieces = right.randomSplit([1.0, 1.0, 1.0], seed=5)
    pieces[0].coalesce(1).write.mode("append").parquet(new)
    # First run sees only part of the files, as if the job had stopped there.
    stream_diff(spark, old, new, work, ["k", "e"])
    for p in pieces[1:]:
        p.coalesce(1).write.mode("append").parquet(new)
    got = stream_diff(spark, old, new, work, ["k", "e"])
    assert plain(got) == expected
    # A rerun with nothing new gives the same result again.
    assert plain(stream_diff(spark, old, new, work, ["k", "e"])) == expected


def test_stream_diff_republishes_while_running(spark, tmp_path):
    from snapdiff.sources.versioned import _versions

    left, right = table(spark, 21), table(spark, 22)
    old, new, work = str(tmp_path / "old"), str(tmp_path / "in"), str(tmp_path / "work")
    left.write.parquet(old)
    write_in_parts(right, new, 4)
    got = stream_diff(spark, old, new, work, ["k", "e"], refresh_every=1)
    assert plain(got) == plain(diff(left, right, ["k", "e"]))
    # One version per micro-batch while running, and one when caught up.
    assert len(_versions(spark, f"{work}/result")) >= 3


def test_stream_membership_and_totals_and_upsert(spark, tmp_path):
    left, right = table(spark, 3), table(spark, 4)
    right.cache()
    old, new = str(tmp_path / "old"), str(tmp_path / "in")
    left.write.parquet(old)
    write_in_parts(right, new, 3)
    got = stream_membership(spark, old, new, str(tmp_path / "m"))
    assert plain(got) == plain(row_membership(left, right))
    totals = stream_control_totals(spark, new, str(tmp_path / "t"), "v", "w")
    want = right.groupBy("v").agg(F.count(F.lit(1)).alias("rows"), F.sum("w").alias("w"))
    assert plain(totals) == plain(want)
    master_rows = [(100, 1, "old", 1.0), (1, 1, "old", 1.0), (100, 1, "old", 1.0)]
    master = str(tmp_path / "master")
    spark.createDataFrame(master_rows, SCHEMA).write.parquet(master)
    up = stream_upsert(spark, master, new, str(tmp_path / "u"), ["k", "e"])
    keys_streamed = {(r["k"], r["e"]) for r in right.select("k", "e").collect()}
    expected = plain(right.distinct()) + Counter(
        {(100, 1, "old", 1.0): 1} if (100, 1) not in keys_streamed else {}
    )
    if (1, 1) not in keys_streamed:
        expected[(1, 1, "old", 1.0)] += 1
    assert plain(up) == expected


def test_merge_diff_rolls_forward_and_is_idempotent(spark, tmp_path):
    left, right = table(spark, 5), table(spark, 6)
    cmp = prepare(left, right, ["k", "e"])
    d = diff(left, right, ["k", "e"])
    target = str(tmp_path / "target")
    write_version(spark, target, left.distinct())
    once = apply_diff(spark, target, d, cmp.columns)
    assert plain(once) == plain(right.distinct())
    twice = apply_diff(spark, target, d, cmp.columns)
    assert plain(twice) == plain(right.distinct())
    assert plain(merge_diff(right.distinct(), d, cmp.columns)) == plain(right.distinct())


def test_bisection_finds_exactly_the_changed_keys(spark):
    left, right = table(spark, 7), table(spark, 8)
    cmp = prepare(left, right, ["k", "e"])
    want = Counter(
        (r["k"], r["e"]) for r in stats.key_status(cmp).where(F.col("status") != "same").collect()
    )
    got = Counter((r["k"], r["e"]) for r in bisect_differences(cmp, bucket_bits=(2, 4)).collect())
    assert got == want


def test_null_positions_change_the_fingerprint(spark):
    left = spark.createDataFrame([(1, 1, None, 5.0)], SCHEMA)
    right = spark.createDataFrame([(1, 1, "5.0", None)], SCHEMA)
    assert bisect_differences(prepare(left, right, ["k", "e"])).count() == 1


def test_estimates_are_close(spark):
    left, right = table(spark, 9, 2000), table(spark, 10, 2000)
    exact_keys = left.select("k", "e").distinct().count()
    est = {r["side"]: r["approx_keys"] for r in approx.distinct_keys(left, right, ["k", "e"]).collect()}
    assert abs(est["left"] - exact_keys) <= 0.02 * exact_keys
    cmp = prepare(left, right, ["k", "e"])
    changed = stats.key_status(cmp).where(F.col("status") != "same").count()
    got = approx.changed_keys(cmp).collect()[0][0]
    assert abs(got - changed) <= 0.02 * changed
    full = {r["diff_type"]: r["estimated_rows"] for r in approx.sampled_diff_estimate(left, right, ["k", "e"], 1.0).collect()}
    exact = {r["diff_type"]: r["rows"] for r in stats.diff_type_counts(diff(left, right, ["k", "e"])).collect()}
    assert full == exact


def test_quantiles_rank_within_bound(spark):
    for n in (7, 67, 1000, 2500):
        values = [float(i) for i in range(1, n + 1)]
        df = spark.createDataFrame([(v,) for v in values], "x double")
        got = {r["q"]: r["value"] for r in approx.quantiles(df, "x", [0.5, 0.9, 0.99]).collect()}
        for q, v in got.items():
            assert v in values
            assert abs(values.index(v) + 1 - q * n) <= max(0.01 * n, 0.5), (n, q, v)


def test_stream_diff_with_an_empty_landing_folder(spark, tmp_path):
    left, right = table(spark, 31), table(spark, 32)
    old, new, work = str(tmp_path / "old"), tmp_path / "in", str(tmp_path / "work")
    left.write.parquet(old)
    new.mkdir()
    first = stream_diff(spark, old, str(new), work, ["k", "e"], right_schema=right.schema)
    assert plain(first) == plain(diff(left, right.limit(0), ["k", "e"]))
    right.coalesce(2).write.mode("append").parquet(str(new))
    second = stream_diff(spark, old, str(new), work, ["k", "e"], right_schema=right.schema)
    assert plain(second) == plain(diff(left, right, ["k", "e"]))


def test_repeated_batch_changes_nothing(spark, tmp_path):
    old, new, work = str(tmp_path / "old"), str(tmp_path / "new"), str(tmp_path / "work")
    left = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    right = spark.createDataFrame([(1, "a"), (1, "a"), (2, "c")], "k long, v string")
    left.write.parquet(old)
    right.write.parquet(new)
    expected = sorted(map(tuple, stream_diff(spark, old, new, work, ["k"]).collect()))
    assert expected == [("C", "v", 2, "b", "c")]
    # A batch that was written but not recorded as done is written again after a restart.
    right.select(F.col("k").alias("c0"), F.col("v").alias("c1")).write.mode("append").parquet(arrived_path(work))
    assert sorted(map(tuple, stream_diff(spark, old, new, work, ["k"]).collect())) == expected
