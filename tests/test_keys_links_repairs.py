"""Finding keys and column mappings, linking records and repairing roots, against brute force and known answers."""

from __future__ import annotations

import math
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from conftest import normalize
from snapdiff.jobs.pairs import infer_column_mapping
from snapdiff.jobs.partners import partners_link_without_codes, partners_minimal_keys, partners_pair
from snapdiff.jobs.tables import read_table
from snapdiff.operators.keys import find_minimal_keys, minimal_keys
from snapdiff.operators.link import Field, link_records, text_words
from snapdiff.operators.mapping import column_mapping
from snapdiff.plans import repair
from snapdiff.plans.roots import RunSettings


def brute_keys(tables):
    columns = tables[0].columns
    rows = [{normalize(tuple(r[c] for c in columns)) for r in t.collect()} for t in tables]
    keys = []
    for size in range(1, len(columns) + 1):
        for picked in combinations(range(len(columns)), size):
            if not any(set(key) <= set(picked) for key in keys):
                if all(len({tuple(r[i] for i in picked) for r in side}) == len(side) for side in rows):
                    keys.append(picked)
    return {tuple(columns[i] for i in key) for key in keys}


@pytest.fixture(scope="module")
def small_tables(spark):
    schema = "`a.b` int, n double, t array<string>, s struct<x: int, y: string>, k string"
    rows = [
        (1, math.nan, ["x", None], (1, None), "a"), (1, math.nan, [None, "x"], (1, None), "a"),
        (2, 0.0, None, (None, "1"), "b"), (2, -0.0, None, (None, "1"), "b"), (None, None, [], None, "a"),
        (3, 1.5, ["x"], (1, "b"), "c"), (3, 2.5, ["x"], (1, "b"), "c"),
    ]
    return [spark.createDataFrame(part, schema) for part in (rows, rows[:3] + [(1, 7.0, ["q"], None, None)] * 2)]


@pytest.mark.parametrize("sample_rows", [0, 2, 1000])
def test_minimal_keys_equal_brute_force(small_tables, sample_rows):
    want = brute_keys(small_tables)
    assert len(want) > 0 and all(len(key) > 1 for key in want)
    assert set(find_minimal_keys(small_tables, sample_rows)) == want
    assert set(find_minimal_keys(small_tables[::-1], sample_rows)) == want


def test_keys_of_tables_without_rows(small_tables):
    empty = small_tables[0].limit(0)
    assert {tuple(r) for r in minimal_keys([empty, empty]).collect()} == {(c, 1) for c in empty.columns}
    with pytest.raises(ValueError, match="same columns"):
        minimal_keys([empty, empty.drop("k")])


def test_partner_keys_equal_brute_force(spark, tables_dir):
    found = partners_minimal_keys(spark, tables_dir).collect()
    assert {tuple(r["key_columns"].split("::")) for r in found} == brute_keys(partners_pair(spark, tables_dir))
    assert all(r["column_count"] == len(r["key_columns"].split("::")) for r in found)


def brute_mapping(left, right):
    def values(table):
        rows = table.collect()
        return [
            (f.dataType.simpleString().replace("bigint", "int"), {normalize(r[i]) for r in rows if r[i] is not None})
            for i, f in enumerate(table.schema)
        ]

    ls, rs, found, used = values(left), values(right), set(), set()
    for name, (kind, own) in zip(left.columns, ls):
        best = (0, 0, None)
        for i, (other, theirs) in enumerate(rs):
            common = len(own & theirs) if kind == other else 0
            if common and common / len(own | theirs) > best[0]:
                best = (common / len(own | theirs), common, i)
        used.add(best[2])
        found.add((name, None if best[2] is None else right.columns[best[2]], best[1], best[0] or None))
    return found | {(None, name, 0, None) for i, name in enumerate(right.columns) if i not in used}


def test_column_mapping_equals_brute_force(spark, small_tables):
    schema = "id long, copy long, word string, `odd name` string, d double, late date"
    left = spark.createDataFrame([(1, 1, "a", None, math.nan, None), (2, 2, "b", "zz", 0.0, None), (2, 2, "b", None, None, None)], schema)
    right = spark.createDataFrame([("a", 1, -0.0, "1"), ("b", 2, math.nan, "q"), ("c", 3, 5.0, None)], "w string, n int, x double, id string")
    for a, b in ((left, right), (right, left), (left, left), (left, right.limit(0)), tuple(small_tables)):
        assert {tuple(r) for r in column_mapping(a, b).collect()} == brute_mapping(a, b)


def test_snapshot_columns_map_to_their_counterparts(spark, tables_dir):
    found = infer_column_mapping(spark, tables_dir).collect()
    for name in ("ledger", "partners", "readings", "rates"):
        pair = [read_table(spark, tables_dir, f"{name}_{side}") for side in ("old", "new")]
        own = {tuple(r)[1:] for r in found if r["dataset"] == name}
        assert own == brute_mapping(*pair)
    assert ("rates", "rate", "Rate") in {tuple(r)[:3] for r in found}


def test_links_agree_with_unchanged_codes(spark, tables_dir):
    """Old and new codes are the same here, though linking never sees them: so they tell which links are right."""
    links = partners_link_without_codes(spark, tables_dir).collect()
    old, new = ({(r[0], r[1]) for r in t.select("partner_code", "market").collect()} for t in partners_pair(spark, tables_dir))
    right = {(r["left_code"], r["left_market"]) for r in links if (r["left_code"], r["left_market"]) == (r["right_code"], r["right_market"])}
    assert len(right) / len(links) > 0.95
    assert len(right) / len(old & new) > 0.98
    changed = [r for r in links if r["score"] < 1]
    assert changed and all(r["left_code"].strip().upper() == r["right_code"].strip().upper() for r in changed)


def test_links_are_one_to_one_and_survive_common_values(spark):
    # Made-up companies: most share one address, some a name, and two are written differently on the right.
    rows = [(i, f"firm {i} works", "Main Road 1", [f"a{i}@x.example"]) for i in range(60)]
    left = [*rows, (100, "Twin Ltd", "Side Road", None), (101, "Twin Ltd", "Side Road", None), (102, None, None, None)]
    right = [(i + 500, name, street, mails) for i, name, street, mails in left]
    right[3] = (503, "Works, firm 3 new", "Main Road 1", ["A3@x.example"])
    right[4] = (504, "firm 4 works", "Moved Street 5", None)
    schema = "id int, name string, street string, mails array<string>"
    mails = F.transform("mails", F.lower)
    fields = [Field("name", text_words(F.col("name")), 2.0), Field("street", text_words(F.col("street"))), Field("mails", mails)]
    blocks = [mails, F.array("name"), F.array("street")]
    for most_pairs in (10, 100_000):
        found = link_records(
            spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), ["id"], fields, blocks, most_pairs=most_pairs
        ).collect()
        assert {(r.left_id.id, r.right_id.id) for r in found} == {(i, i + 500) for i, *_ in left if i != 102}
    nothing = spark.createDataFrame([], schema)
    assert link_records(nothing, spark.createDataFrame(right, schema), ["id"], fields, blocks).count() == 0


@pytest.fixture
def roots(spark, tmp_path):
    left, right = f"{tmp_path}/left", f"{tmp_path}/right"
    rows = spark.range(20).withColumn("v", F.col("id") % 3)
    for name in ("same", "drifted", "other columns", "missing"):
        rows.unionByName(rows.limit(2)).write.parquet(f"{left}/{name}")
    rows.repartition(2).write.parquet(f"{right}/same")
    rows.where("id > 4").write.parquet(f"{right}/drifted")
    rows.withColumnRenamed("v", "w").write.parquet(f"{right}/other columns")
    rows.write.parquet(f"{right}/extra")
    return tmp_path, RunSettings(left, right)


def files(folder):
    return {str(p): p.stat().st_mtime_ns for p in folder.rglob("*.parquet") if not {"_replaced", "_repairing"} & set(p.parts)}


def test_repair_rewrites_only_what_disagrees(spark, roots):
    folder, settings = roots
    before = files(folder)
    found = {r["dataset"]: tuple(r)[1:] for r in repair.repair_root(spark, settings).collect()}
    assert found == {
        "same": ("equal", "kept", "equal", 0), "extra": ("left_missing", "kept", "left_missing", 0),
        "drifted": ("different", "replaced", "equal", 22), "other columns": ("schema_mismatch", "replaced", "equal", 22),
        "missing": ("right_missing", "added", "equal", 22),
    }
    after = files(folder)
    kept = {p for p in before if "/left/" in p or "/right/same/" in p or "/right/extra/" in p}
    assert {p: after[p] for p in kept} == {p: before[p] for p in kept}
    assert len(list((folder / "right" / "_replaced").iterdir())) == 2
    again = repair.repair_root(spark, settings)
    assert {r["action"] for r in again.collect()} == {"kept"} and files(folder) == after


@pytest.mark.parametrize("moves", [0, 1, 2, 3])
def test_a_stopped_repair_completes_on_the_next_run(spark, roots, monkeypatch, moves):
    folder, settings = roots
    done, move = [], repair.move_folder

    def stopping(*args):
        if len(done) == moves:
            raise InterruptedError("stopped")
        done.append(args)
        return move(*args)

    monkeypatch.setattr(repair, "move_folder", stopping)
    with pytest.raises(InterruptedError):
        repair.repair_root(spark, settings)
    monkeypatch.undo()
    status = {r["dataset"]: r["status_after"] for r in repair.repair_root(spark, settings).collect()}
    assert status.pop("extra") == "left_missing" and set(status.values()) == {"equal"} and len(status) == 4
    assert {r["rows_written"] for r in repair.repair_root(spark, settings).collect()} == {0}
