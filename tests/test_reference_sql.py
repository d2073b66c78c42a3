"""Silver, gold and metric jobs equal their independent DuckDB statements."""

import os

import duckdb
import pytest

from compare import mismatches, register_tables
from martflow import jobs
from martflow.plans import reference_sql

RAW = ["raw_orders", "raw_customers", "raw_products", "landing_lines"]


def _folders(data_dir):
    out = [os.path.join(data_dir, "sf0.001")]
    odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    for cand in (os.path.join(data_dir, "odd"), odd):
        if os.path.isdir(cand) and os.path.exists(os.path.join(cand, "raw_orders.parquet")):
            out.append(cand)
            break
    return out


@pytest.mark.parametrize("name", reference_sql.names())
def test_job_matches_reference_sql(spark, data_dir, name):
    for folder in _folders(data_dir):
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        register_tables(con, folder, RAW)
        expected = con.execute(reference_sql.statement(name)).fetchall()
        got = getattr(jobs, name)(spark, folder).collect()
        assert mismatches(got, expected) == [], (name, folder)
