"""Balance breaks, total bridges, three-way merges, the register and text deliveries, on small made-up rows."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from snapdiff.operators import register as register_module
from snapdiff.operators.diff import prepare
from snapdiff.operators.gaps import balance_breaks, total_bridge
from snapdiff.operators.merge import three_way_merge
from snapdiff.operators.register import read_register, record_run
from snapdiff.plans.delivery import compare_delivery
from snapdiff.sources.delimited import read_delimited, write_delimited

ENTRY = "entry int, account string, day date, amount decimal(9,2)"


def entries(seed: int) -> list[tuple]:
    draw = random.Random(seed)
    rows = [
        (draw.randrange(12), draw.choice(["a", "b", None]), date(2026, 1, draw.randrange(1, 9)), draw.choice([None, *map(Decimal, (1, 2, -1, -2))]))
        for _ in range(40)
    ]
    return rows + rows[:5]


def breaks_by_day(left: list[tuple], right: list[tuple]) -> set[tuple]:
    """Walk through the calendar and compare both balances on every day."""
    found = set()
    for account in {row[1] for row in left + right}:
        balance = lambda rows, day: sum((r[3] or 0 for r in set(rows) if r[1] == account and r[2] <= day), Decimal(0))
        began, most = None, Decimal(0)
        for day in (date(2026, 1, 1) + timedelta(n) for n in range(10)):
            gap = abs(balance(right, day) - balance(left, day))
            if gap and began is None:
                began, most = day, gap
            elif gap:
                most = max(most, gap)
            elif began:
                found.add((account, began, day, most))
                began = None
        if began:
            found.add((account, began, None, most))
    return found


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_breaks_equal_a_walk_through_the_calendar(spark, seed):
    left, right = entries(seed), entries(seed)[:30] + entries(seed + 100)[:10]
    a, b = spark.createDataFrame(left, ENTRY), spark.createDataFrame(right, ENTRY)
    for one, two in ((a, b), (b, a)):
        found = balance_breaks(prepare(one, two, ["entry"]), ["account"], "day", "amount")
        assert {tuple(r) for r in found.collect()} == breaks_by_day(left, right)
    assert balance_breaks(prepare(a, a, ["entry"]), ["account"], "day", "amount").count() == 0


def test_entries_without_a_day_break_no_balance(spark):
    left, right = spark.createDataFrame([], ENTRY), spark.createDataFrame([(1, "a", None, Decimal(5))], ENTRY)
    assert balance_breaks(prepare(left, right, ["entry"]), ["account"], "day", "amount").count() == 0


def test_bridge_adds_up_to_the_gap_between_totals(spark):
    left, right = entries(5), entries(5)[:30] + entries(6)[:10] + entries(5)[:2] + [(99, "c", date(2026, 1, 1), None)]
    cmp = prepare(spark.createDataFrame(left, ENTRY), spark.createDataFrame(right, ENTRY), ["entry"])
    found = {(r["account"], r["cause"]): (r["row_gap"], r["amount_gap"]) for r in total_bridge(cmp, "account", "amount").collect()}
    assert found[("c", "inserted")] == (1, 0)
    want, alone = defaultdict(lambda: [0, Decimal(0)]), [{r[0] for r in set(a) - set(b)} for a, b in ((left, right), (right, left))]
    for rows, others, sign, lone in ((left, right, -1, "deleted"), (right, left, 1, "inserted")):
        for row in rows:
            cause = "copies" if row in others else "changed" if row[0] in alone[0] & alone[1] else lone
            want[row[1], cause][0] += sign
            want[row[1], cause][1] += sign * (row[3] or 0)
    assert found == {key: tuple(gaps) for key, gaps in want.items()}


def test_merge_takes_every_edit_and_names_contradictions(spark):
    schema = "id int, `a.b` int, tags array<string>, x double"
    base = [(1, 1, ["p"], 0.0), (2, 1, ["p"], 1.0), (3, 1, None, 1.0), (4, 1, None, 1.0), (5, 1, None, 1.0), (6, 1, None, 1.0),
            (7, 1, None, 1.0), (7, 2, None, 1.0), (8, 8, None, None), (8, 9, None, None), (None, 1, ["p"], float("nan"))]
    first = [(1, 2, ["p"], -0.0), (2, 2, None, 1.0), (3, 2, None, 2.0), (5, 1, None, 1.0), (6, 7, None, 1.0),
             (7, 1, None, 1.0), (9, 9, None, 9.0), (9, 9, None, 9.0), (None, 1, ["q"], float("nan")), (11, 1, None, 3.0)]
    second = [(1, 1, ["q"], 0.0), (2, 2, ["q"], 1.0), (3, 3, ["p"], 2.0), (4, 1, None, 1.0),
              (7, 1, None, 1.0), (8, 9, None, None), (8, 8, None, None), (None, 5, ["p"], float("nan")), (11, 2, None, 3.0)]
    a, b, c = (spark.createDataFrame(rows, schema) for rows in (base, first, second))
    want = {
        (1, 2, "q", 0.0, ""),                   # each version edited another column
        (2, 2, "p", 1.0, "tags"),               # edited alike in one column, against each other in another
        (3, 1, "p", 2.0, "a.b"),
        (6, 7, None, 1.0, "deleted"),           # dropped by one, edited by the other
        (7, None, None, None, "repeated_key"),
        (9, 9, None, 9.0, ""),                  # added by one
        (11, None, None, 3.0, "a.b"),           # added by both
        (None, 5, "q", "nan", ""),
    }
    # 4, 5 and 8 were dropped by one version and left as they were by the other.
    for one, two in ((b, c), (c, b)):
        rows = three_way_merge(a, one, two, ["id"]).collect()
        assert {(r[0], r[1], r[2] and r[2][0], "nan" if r[3] != r[3] else r[3], r[4]) for r in rows} == want
        assert len(rows) == len(want)
    with pytest.raises(ValueError, match="already have"):
        three_way_merge(a, b, c, ["id"], conflicts="x")


def test_register_reopens_items_and_survives_stops(spark, tmp_path, monkeypatch):
    register, schema = f"{tmp_path}/register", "k int, v int"
    left = spark.createDataFrame([(1, 1), (2, 1), (None, 1)], schema)
    runs = [[(1, 2), (2, 1)], [(1, 1), (2, 2), (None, 1)], [(1, 3), (2, 2), (None, 1)]]
    days = [date(2026, 7, d) for d in (1, 2, 3)]
    assert read_register(spark, register) is None
    for day, rows in zip(days, runs):
        with monkeypatch.context() as patch:
            patch.setattr(register_module, "load_snapshot", lambda *_: (_ for _ in ()).throw(InterruptedError("stopped")))
            with pytest.raises(InterruptedError):
                record_run(spark, register, left, spark.createDataFrame(rows, schema), ["k"], day)
        for _ in range(2):
            record_run(spark, register, left, spark.createDataFrame(rows, schema), ["k"], day)
    assert sorted(map(tuple, read_register(spark, register).collect()), key=str) == sorted([
        (1, days[0], days[1]), (None, days[0], days[1]), (2, days[1], None), (1, days[2], None)
    ], key=str)


# Made-up texts that try to break the format.
ODD_TEXTS = ["", None, "\\N", "\\", "\\\\n", "\\\n", "a\tb", "a\r\nb", "\n", '"', "'", ",;|", "\b\f\v", "\\;", "\\t\t\\", "ü\u2028x", "NULL", " "]


def test_texts_survive_a_delivery(spark, tmp_path):
    rows = [(i, text, datetime(2026, 1, 1, 0, 0, 0, i)) for i, text in enumerate(ODD_TEXTS)] + [(None, None, None)]
    table = spark.createDataFrame(rows, "`n.o` int, text string, at timestamp_ntz")
    write_delimited(table, f"{tmp_path}/text")
    accepted, rejected = read_delimited(spark, f"{tmp_path}/text", table.schema)
    assert set(map(tuple, accepted.collect())) == set(rows)
    assert rejected.count() == 0
    with pytest.raises(ValueError, match="xs"):
        write_delimited(table.select(F.array(F.lit(1)).alias("xs")), f"{tmp_path}/nested")


def test_unreadable_records_are_set_aside_with_their_reason(spark, tmp_path):
    original = spark.createDataFrame([(1, 1.5, "a"), (2, None, "b")], "id int, v double, t string")
    lines = ["1\t1.5\ta", "2\tn/a\tb", "2\tn/a\tb", "x\ty\t\\N", "3\t1.0", "4\t1.0\tc\td", "5\t\\N\t"]
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(f"{tmp_path}/in")
    found = compare_delivery(spark, original, f"{tmp_path}/in", f"{tmp_path}/rejected").collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        ("D", 2, None, "b"), ("I", 5, None, ""), ("R", 2, None, "b"), ("R", None, None, None), ("R", 3, 1.0, None), ("R", 4, 1.0, "c")
    ], key=str)
    reasons = {r["line"]: r["reason"] for r in spark.read.parquet(f"{tmp_path}/rejected").collect()}
    assert reasons == {
        "2\tn/a\tb": "v is no double", "x\ty\t\\N": "id is no int; v is no double",
        "3\t1.0": "2 fields instead of 3", "4\t1.0\tc\td": "4 fields instead of 3",
    }
