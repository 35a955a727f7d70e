"""Property tests: random small tables with nulls, repeats and float edge values against a brute-force diff."""

from __future__ import annotations

import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from snapdiff.operators.diff import diff

SCHEMA = "k int, j string, v double, w string"

row = st.tuples(
    st.one_of(st.none(), st.integers(0, 3)),
    st.one_of(st.none(), st.sampled_from(["a", "b"])),
    st.one_of(st.none(), st.sampled_from([0.0, -0.0, 1.5, float("nan")])),
    st.one_of(st.none(), st.sampled_from(["x", "y", ""])),
)
table = st.lists(row, max_size=12)


def canon(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return 0.0 if value == 0 else value
    return value


def brute_force(left, right, key_positions):
    lset = {tuple(canon(x) for x in r) for r in left}
    rset = {tuple(canon(x) for x in r) for r in right}
    lo, ro = lset - rset, rset - lset
    out = Counter()

    def key(r):
        return tuple(r[i] for i in key_positions)

    for l in lo:
        partners = [r for r in ro if key(r) == key(l)]
        for r in partners:
            changed = "::".join(
                ("" if l[i] == r[i] else name)
                for i, name in enumerate(["k", "j", "v", "w"])
                if i not in key_positions
            )
            out[("C", key(l), changed)] += 1
        if not partners:
            out[("D", key(l), "")] += 1
    for r in ro:
        if not any(key(l) == key(r) for l in lo):
            out[("I", key(r), "")] += 1
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=table, right=table, composite=st.booleans())
def test_diff_equals_brute_force(spark, left, right, composite):
    keys = ["k", "j"] if composite else ["k"]
    positions = [0, 1] if composite else [0]
    ldf = spark.createDataFrame(left, SCHEMA)
    rdf = spark.createDataFrame(right, SCHEMA)
    got = Counter(
        (r["diff_type"], tuple(canon(r[k]) for k in keys), r["changed_columns"]) for r in diff(ldf, rdf, keys).collect()
    )
    assert got == brute_force(left, right, positions)


def brute_key_status(left, right):
    lset = {tuple(canon(x) for x in r) for r in left}
    rset = {tuple(canon(x) for x in r) for r in right}
    keys = {r[0] for r in lset} | {r[0] for r in rset}
    out = {}
    for k in keys:
        lk = {r for r in lset if r[0] == k}
        rk = {r for r in rset if r[0] == k}
        out[k] = "inserted" if not lk else "deleted" if not rk else "same" if lk == rk else "changed"
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=table, right=table)
def test_key_status_bisection_and_counts_agree(spark, left, right):
    from snapdiff.operators.bisect import bisect_differences
    from snapdiff.operators.diff import prepare
    from snapdiff.operators.stats import diff_size, key_status

    ldf = spark.createDataFrame(left, SCHEMA)
    rdf = spark.createDataFrame(right, SCHEMA)
    cmp = prepare(ldf, rdf, ["k"])
    status = {r["k"]: r["status"] for r in key_status(cmp).collect()}
    assert status == brute_key_status(left, right)
    differing = sorted((r["k"] for r in bisect_differences(cmp, bucket_bits=(1, 3)).collect()), key=repr)
    assert differing == sorted((k for k, s in status.items() if s != "same"), key=repr)
    assert diff_size(cmp).collect()[0]["diff_count"] == diff(ldf, rdf, ["k"]).count()


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=table, right=table)
def test_membership_and_copy_counts_equal_brute_force(spark, left, right):
    from snapdiff.operators.diff import multiset_diff, row_membership

    ldf = spark.createDataFrame(left, SCHEMA)
    rdf = spark.createDataFrame(right, SCHEMA)
    lc = Counter(tuple(canon(x) for x in r) for r in left)
    rc = Counter(tuple(canon(x) for x in r) for r in right)
    want_sides = {r: ("both" if r in lc and r in rc else "left" if r in lc else "right") for r in set(lc) | set(rc)}
    got_sides = {tuple(canon(x) for x in r[:4]): r["side"] for r in row_membership(ldf, rdf).collect()}
    assert got_sides == want_sides
    want_copies = {r: (lc[r], rc[r]) for r in set(lc) | set(rc) if lc[r] != rc[r]}
    got_copies = {tuple(canon(x) for x in r[:4]): (r["left_copies"], r["right_copies"]) for r in multiset_diff(ldf, rdf).collect()}
    assert got_copies == want_copies
