"""Gross profit, restated months, unified accounts and compared builds."""

import os

import duckdb
import pytest

from compare import mismatches, register_tables
from martflow.operators.linking import linked_groups
from martflow.plans import accounts, revenue


def _folders(data_dir):
    odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    found = [os.path.join(data_dir, "sf0.001"), os.path.join(data_dir, "odd"), odd]
    return sorted({f for f in found if os.path.exists(os.path.join(f, "raw_orders.parquet"))})


@pytest.mark.parametrize("job, sql", [
    (revenue.gross_profit_by_category_month, revenue.GROSS_PROFIT_SQL),
    (revenue.revenue_restatements, revenue.RESTATEMENTS_SQL)])
def test_reports_match_their_sql(spark, data_dir, job, sql):
    for folder in _folders(data_dir):
        con = duckdb.connect()
        register_tables(con, folder, ["raw_orders", "raw_customers", "raw_products"])
        expected = con.execute(sql).fetchall()
        assert expected and mismatches(job(spark, folder).collect(), expected) == [], folder


def _groups(pairs):
    """Smallest member within reach, by merging sets."""
    found = []
    for member, value in pairs:
        if member is None:
            continue
        new = ({member}, {value} - {None})
        rest = []
        for members, values in found:
            if members & new[0] or values & new[1]:
                new = (members | new[0], values | new[1])
            else:
                rest.append((members, values))
        found = [*rest, new]
    return {m: min(members) for members, _ in found for m in members}


def test_linked_groups(spark):
    chain = [(f"m{i:02}", f"v{i + d}") for i in range(40) for d in (0, 1)]
    star = [(f"s{i:02}", "hub") for i in range(50)] + [("s07", "other"), ("a", "other")]
    odd = [("x", None), ("y", None), (None, "hub"), ("x", "own"), ("x", "own"), (None, None)]
    crossed = [(f"z{i * 17 % 41:02}", f"w{(i + d) % 41}") for i in range(41) for d in (0, 1)]
    pairs = chain + star + odd + crossed
    rows = linked_groups(spark.createDataFrame(pairs, "member string, value string"), "member", "value")
    assert sorted(map(tuple, rows.collect())) == sorted(_groups(pairs).items())


def test_no_members(spark):
    empty = spark.createDataFrame([], "member string, value string")
    assert linked_groups(empty, "member", "value").count() == 0


def test_accounts_become_persons(spark, data_dir):
    for folder in _folders(data_dir):
        raw = spark.read.parquet(f"{folder}/raw_customers.parquet").select("customer_id", "email").collect()
        pairs = [(c, (e or "").strip(" ").lower() or None) for c, e in raw]
        rows = accounts.unify_customer_accounts(spark, folder).collect()
        assert {r["customer_id"]: r["person_id"] for r in rows} == _groups(pairs)
        assert len(rows) == len({c for c, _ in pairs} - {None})
        size = {}
        for r in rows:
            size[r["person_id"]] = size.get(r["person_id"], 0) + 1
        assert all(r["accounts"] == size[r["person_id"]] for r in rows)
