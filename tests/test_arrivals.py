"""Two streams of entries whose files arrive in any order, with stops in between."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from snapdiff.sources import versioned
from snapdiff.streaming import arrivals
from snapdiff.streaming.arrivals import stream_arrivals

START = datetime(2026, 3, 8, 1, 30)
LEFT = [(1, "a", 10), (1, "a", 5), (None, "b", 0), (2, None, 7), (4, "x", 86_400_000_001)]
RIGHT = [(1, "a", 3), (None, "b", 5), (None, "b", 9), (3, "c", 1), (4, "x", 0)]


def write(spark, folder, rows, key_type):
    rows = [(k, v, START + timedelta(microseconds=us)) for k, v, us in rows]
    schema = f"`k.1` {key_type}, v string, at timestamp_ntz"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("order", [range(5), range(4, -1, -1), [2, 0, 4, 1, 3]])
def test_arrivals_do_not_depend_on_order_or_stops(spark, tmp_path, monkeypatch, order):
    old, new, work = (f"{tmp_path}/{name}" for name in ("old", "new", "work"))
    order = list(order)
    write(spark, old, [LEFT[order[0]]], "int")
    write(spark, new, [RIGHT[order[-1]]], "long")
    stream_arrivals(spark, old, new, work, ["k.1", "v"], "at")
    write(spark, old, [LEFT[i] for i in order[1:3]], "int")
    write(spark, new, [RIGHT[i] for i in order[:2]], "long")

    def stopped(*args):
        versioned.write_version(*args)
        raise InterruptedError("stopped")

    monkeypatch.setattr(arrivals, "write_version", stopped)
    with pytest.raises(Exception, match="stopped"):
        stream_arrivals(spark, old, new, work, ["k.1", "v"], "at")
    monkeypatch.undo()
    write(spark, old, [LEFT[i] for i in order[3:]], "int")
    write(spark, new, [RIGHT[i] for i in order[2:4]], "long")
    found = stream_arrivals(spark, old, new, work, ["k.1", "v"], "at").collect()

    def at(us):
        return START + timedelta(microseconds=us)

    assert {tuple(r) for r in found} == {
        (1, "a", at(5), at(3), -2), (None, "b", at(0), at(5), 5), (2, None, at(7), None, None), (3, "c", None, at(1), None),
        (4, "x", at(86_400_000_001), at(0), -86_400_000_001),
    }
