"""What differences have in common, and histories of tables, on small made-up rows."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from snapdiff.operators import history
from snapdiff.operators.causes import consistent_recodings, difference_drivers
from snapdiff.operators.diff import prepare
from snapdiff.operators.history import load_snapshot, read_history

DAYS = [date(2026, 7, day) for day in range(1, 6)]


def test_each_subset_adds_up_to_the_total(spark):
    schema = "k int, a string, b string"
    left = spark.createDataFrame([(1, "x", None), (2, "x", None), (2, "x", None), (3, None, "y"), (4, None, None)], schema)
    right = spark.createDataFrame([(1, "x", None), (3, None, "z")], schema)
    found = difference_drivers(prepare(left, right, ["k"]), {"a": F.col("a"), "b": F.col("b")}).collect()
    assert {tuple(r) for r in found} == {
        ("", None, None, 4, 3, 0.75),
        ("a", "x", None, 2, 1, 0.5), ("a", None, None, 2, 2, 1.0),
        ("b", None, "y", 1, 1, 1.0), ("b", None, None, 3, 2, 2 / 3),
        ("a::b", "x", None, 2, 1, 0.5), ("a::b", None, "y", 1, 1, 1.0), ("a::b", None, None, 1, 1, 1.0),
    }
    assert difference_drivers(prepare(left.limit(0), right, ["k"]), {"a": F.col("a")}).count() == 0


def test_only_values_always_recoded_alike_appear(spark):
    schema = "k int, a string"
    pairs = [("eur", "EUR"), ("eur", "EUR"), ("usd", "USD"), ("gbp", "GBP"), ("gbp", "gbp"), (None, "none"), (None, "none"),
             ("gone", None), ("gone", None), ("same", "same"), ("same", "same"), ("half", None), ("half", "x")]
    left = [(i, a) for i, (a, _) in enumerate(pairs)] + [(90, "eur"), (90, "other"), (None, "eur"), (0, "eur")]
    right = [(i, b) for i, (_, b) in enumerate(pairs)] + [(90, "nothing"), (None, "EUR")]
    cmp = prepare(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), ["k"])
    assert {tuple(r) for r in consistent_recodings(cmp, ["a"]).collect()} == {
        ("a", "eur", "EUR", 3), ("a", None, "none", 2), ("a", "gone", None, 2)
    }


@pytest.fixture
def snapshots(spark):
    schema = "`k.1` string, v double"
    rows = [[("a", 1.0), ("b", None), ("b", None)], [("a", 1.0), ("c", 0.0)], [("b", None), ("c", -0.0)], []]
    return [spark.createDataFrame(part, schema) for part in rows]


def load_all(spark, table, snapshots):
    for snapshot, day in zip(snapshots, DAYS):
        load_snapshot(spark, table, snapshot, day)


def test_history_holds_each_snapshot(spark, tmp_path, snapshots):
    table = f"{tmp_path}/history"
    assert read_history(spark, table) is None
    load_all(spark, table, snapshots)
    found = read_history(spark, table)
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("a", 1.0, DAYS[0], DAYS[2]), ("b", None, DAYS[0], DAYS[1]), ("b", None, DAYS[2], DAYS[3]), ("c", 0.0, DAYS[1], DAYS[3])
    ], key=str)
    for snapshot, day in zip(snapshots, DAYS):
        valid = found.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))
        assert {tuple(r)[:2] for r in valid.collect()} == {tuple(r) for r in snapshot.collect()}


def test_history_is_the_same_after_reruns_and_stops(spark, tmp_path, snapshots, monkeypatch):
    table = f"{tmp_path}/history"
    load_all(spark, table, snapshots[:2])
    want = sorted(map(tuple, read_history(spark, table).collect()), key=str)
    load_snapshot(spark, table, snapshots[1], DAYS[1])
    assert sorted(map(tuple, read_history(spark, table).collect()), key=str) == want

    def stopped(spark, table, rows):
        rows.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/version=000000009-stopped")
        raise InterruptedError("stopped")

    monkeypatch.setattr(history, "write_version", stopped)
    with pytest.raises(InterruptedError):
        load_snapshot(spark, table, snapshots[2], DAYS[2])
    monkeypatch.undo()
    assert sorted(map(tuple, read_history(spark, table).collect()), key=str) == want
    with pytest.raises(ValueError, match="comes before"):
        load_snapshot(spark, table, snapshots[0], DAYS[0])
    load_snapshot(spark, table, snapshots[2], DAYS[2])
    assert read_history(spark, table).where("valid_to is null").count() == 2
