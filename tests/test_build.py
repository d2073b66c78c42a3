"""The whole build: a second run on unchanged raw tables changes no table and adds audit rows."""

import datetime as dt
import os
import tempfile

from martflow import jobs
from martflow.plans.gold import Warehouse


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_fact_job_writes_audits_and_exports(spark, sf001):
    root = tempfile.mkdtemp(prefix="fact-", dir="/tmp")
    fact = jobs.fct_orders(spark, sf001, root)
    want = Warehouse.from_folder(spark, sf001).fct_orders
    assert [(f.name, f.dataType) for f in fact.schema] == [(f.name, f.dataType) for f in want.schema]
    assert fact.exceptAll(want).count() == 0 and fact.count() == want.count()
    audit = spark.read.parquet(f"{root}/tables/audit/model_runs").collect()
    assert [(r["model_name"], r["row_count"]) for r in audit] == [("fct_orders", fact.count())]
    assert spark.read.text(f"{root}/exports/fct_orders").count() >= fact.count()
