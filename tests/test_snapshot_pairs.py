"""Snapshot pairs derived from the shared tables, diffed in Spark and checked against SQL set operations in DuckDB.

Each pair's two sides are written once as SQL that runs unchanged in Spark
and DuckDB. The expected diff is computed in DuckDB with EXCEPT and a full
outer join, independently of the Spark plan.
"""

from __future__ import annotations

import pytest

from snapdiff.jobs.tables import keyed_diff_sql
from snapdiff.operators.diff import diff

from conftest import assert_same_rows

SHARED = ["orders", "conversations", "lineitem", "customer", "events", "embeddings"]

PAIRS = {
    "unique_key": (
        "SELECT * FROM orders WHERE o_orderkey % 20 <> 1",
        """SELECT o_orderkey, o_custkey,
                  CASE WHEN o_orderkey % 10 = 3 THEN 'X' ELSE o_orderstatus END AS o_orderstatus,
                  CASE WHEN o_orderkey % 7 = 0 THEN o_totalprice + 1 ELSE o_totalprice END AS o_totalprice,
                  o_orderdate,
                  CASE WHEN o_orderkey % 50 = 4 THEN NULL ELSE o_orderpriority END AS o_orderpriority
           FROM orders WHERE o_orderkey % 20 <> 2""",
        ["o_orderkey"],
        ["o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority"],
    ),
    "composite_key": (
        "SELECT * FROM conversations WHERE conv_id % 10 <> 1",
        """SELECT conv_id, turn, role, CASE WHEN conv_id % 5 = 0 THEN text || '!' ELSE text END AS text
           FROM conversations WHERE turn <> 3""",
        ["conv_id", "turn"],
        ["role", "text"],
    ),
    "duplicate_keys": (
        "SELECT l_orderkey, l_linenumber, l_partkey, l_quantity FROM lineitem",
        """SELECT l_orderkey, l_linenumber, l_partkey,
                  CASE WHEN l_partkey % 10 = 0 THEN l_quantity + 1 ELSE l_quantity END AS l_quantity
           FROM lineitem WHERE l_suppkey % 25 <> 0""",
        ["l_orderkey", "l_linenumber"],
        ["l_partkey", "l_quantity"],
    ),
    "null_keys": (
        "SELECT nullif(c_custkey, 7) AS k, c_acctbal FROM customer",
        """SELECT nullif(c_custkey, 7) AS k, CASE WHEN c_custkey % 100 = 7 THEN NULL ELSE c_acctbal END AS c_acctbal
           FROM customer WHERE c_custkey <> 8""",
        ["k"],
        ["c_acctbal"],
    ),
    "array_values": (
        "SELECT vec_id, embedding FROM embeddings",
        """SELECT e.vec_id, o.embedding FROM embeddings e JOIN embeddings o
           ON o.vec_id = CASE WHEN e.vec_id % 25 = 0 THEN e.vec_id + 1 ELSE e.vec_id END""",
        ["vec_id"],
        ["embedding"],
    ),
}


@pytest.fixture(scope="module")
def shared(spark, tables_dir, duck):
    for t in SHARED:
        spark.read.parquet(f"{tables_dir}/{t}.parquet").createOrReplaceTempView(t)
        duck.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return spark


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_pair_matches_set_operations(shared, duck, name):
    left_sql, right_sql, keys, values = PAIRS[name]
    got = diff(shared.sql(left_sql), shared.sql(right_sql), keys)
    assert_same_rows(got, duck, keyed_diff_sql(left_sql, right_sql, keys, values))


def test_keyless_pair_with_repeated_rows(shared, duck):
    left_sql = "SELECT user_id, event_type FROM events WHERE event_id % 4 = 0"
    right_sql = "SELECT user_id, event_type FROM events WHERE event_id % 4 = 1"
    got = diff(shared.sql(left_sql), shared.sql(right_sql))
    want = f"""
        SELECT 'D' AS diff_type, '' AS changed_columns, * FROM ({left_sql} EXCEPT {right_sql})
        UNION ALL SELECT 'I', '', * FROM ({right_sql} EXCEPT {left_sql})
    """
    assert_same_rows(got, duck, want)


def test_exclusion_by_name_and_pattern(shared, duck):
    left_sql, right_sql, keys, _ = PAIRS["unique_key"]
    got = diff(shared.sql(left_sql), shared.sql(right_sql), keys, exclude=["o_orderstatus"], exclude_patterns=["o_.*price"])
    kept = "o_orderkey, o_custkey, o_orderdate, o_orderpriority"
    want = keyed_diff_sql(
        f"SELECT {kept} FROM ({left_sql})", f"SELECT {kept} FROM ({right_sql})", keys,
        ["o_custkey", "o_orderdate", "o_orderpriority"],
    )
    assert_same_rows(got, duck, want)
