"""Streams over several small files (several micro-batches) equal the batch results."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from martflow.plans import staging
from martflow.schemas import raw_schema
from martflow.streaming import feeds

COLS = ["order_id", "customer_id", "product_id", "order_date", "ship_date", "status",
        "quantity", "unit_price", "discount", "region"]


def _raw(spark, rows):
    return spark.createDataFrame(rows, raw_schema("orders"))


def _files(spark, folder, batches):
    for i, rows in enumerate(batches):
        _raw(spark, rows).coalesce(1).write.parquet(f"{folder}/part{i:03d}")


def _stream(spark, folder):
    return feeds.read_stream(spark, f"{folder}/*", raw_schema("orders"), max_files=1)


T = [dt.datetime(2024, 1, d) for d in range(1, 6)]
# Made-up orders: an order that is returned later, a late copy, a NULL id and odd text.
BATCHES = [
    [("1", "C1", "P1", "2024-01-01", "2024-01-02", "completed", "2", "10", "0", "n", T[1], "a"),
     ("2", "C2", "P1", "2024-01-01", None, "pending", "1", "5", "1", "s", T[1], "a"),
     (None, "C3", "P2", "2024-01-02", None, "completed", "1", "7", "0", "e", T[1], "a")],
    [("1", "C1", "P1", "2024-01-01", "2024-01-02", "returned", "2", "10", "0", "n", T[2], "b"),
     ("2", "C2", "P1", "2024-01-01", None, "completed", "1", "5", "1", "s", T[0], "old"),
     ("3", "C3", "P2", "bad", None, " Completed ", "2.5", "4", "0", None, T[2], "b")],
    [("2", "C2", "P1", "2024-01-03", None, "completed", "1", "6", "1", "s", T[3], "c"),
     ("02", "C2", "P1", "2024-01-03", None, "returned", "1", "6", "1", "s", T[3], "c"),
     ("4", "C4", "P3", "2024-01-03", None, "completed", "1", None, "0", "w", T[3], "c")],
]


def test_stream_upsert_equals_batch(spark):
    folder = tempfile.mkdtemp(prefix="src-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="up-", dir="/tmp")
    _files(spark, folder, BATCHES)
    feeds.upsert_stream(spark, _stream(spark, folder), "orders", f"{work}/silver", f"{work}/ck")
    feeds.upsert_stream(spark, _stream(spark, folder), "orders", f"{work}/silver", f"{work}/ck")
    got = feeds.current_silver(spark, f"{work}/silver").filter(F.col("order_id").isNotNull())
    everything = _raw(spark, [r for b in BATCHES for r in b])
    want = staging.stg_orders(everything).filter(F.col("order_id").isNotNull())
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_daily_revenue_stream_equals_batch(spark):
    folder = tempfile.mkdtemp(prefix="src-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="rev-", dir="/tmp")
    _files(spark, folder, BATCHES)
    for _ in range(2):
        feeds.daily_revenue_stream(spark, _stream(spark, folder), f"{work}/orders",
                                   f"{work}/daily", f"{work}/ck")
    got = {r["order_date"]: (r["revenue"], r["order_count"])
           for r in feeds.daily_revenue(spark, f"{work}/daily").collect()}
    stg = staging.stg_orders(_raw(spark, [r for b in BATCHES for r in b])).filter(
        F.col("order_id").isNotNull()).collect()
    want = {}
    for r in stg:
        rev = None if r["net_amount"] is None else (
            -r["net_amount"] if r["status"] == "RETURNED" else r["net_amount"])
        s, n = want.get(r["order_date"], (None, 0))
        want[r["order_date"]] = (s if rev is None else (s or 0) + rev, n + 1)
    assert got == want


def test_daily_revenue_state_is_narrow_and_replays(spark):
    folder, work = (tempfile.mkdtemp(prefix=p, dir="/tmp") for p in ("src-", "rev-"))
    _files(spark, folder, BATCHES)
    totals = []
    for checkpoint in ("ck", "lost"):  # without its checkpoint the stream hands over every batch again
        feeds.daily_revenue_stream(spark, _stream(spark, folder), f"{work}/orders", f"{work}/daily",
                                   f"{work}/{checkpoint}")
        totals.append(sorted(map(str, feeds.daily_revenue(spark, f"{work}/daily").collect())))
    assert totals[0] == totals[1]
    state = spark.read.parquet(f"{work}/orders/data")
    assert state.count() == state.select("order_key").distinct().count()
    assert not {"order_sk", "region", "quantity", "unit_price"} & set(state.columns)


def test_ingest_stream_once_per_file(spark):
    folder = tempfile.mkdtemp(prefix="land-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="ing-", dir="/tmp")
    h = ",".join(COLS)
    a1, a2 = dt.datetime(2025, 1, 16, 1), dt.datetime(2025, 1, 17, 1)
    deliveries = [
        [("orders_a.csv", 1, h, a1), ("orders_a.csv", 2, "1,C,P,2025-01-15,,pending,1,2,0,x", a1)],
        [("orders_a.csv", 1, h, a2), ("orders_a.csv", 2, "1,C,P,2025-01-15,,done,1,2,0,x", a2),
         ("orders_b.csv", 1, h, a2), ("orders_b.csv", 2, "2,C,P,2025-01-15,,x", a2)],
    ]
    for i, rows in enumerate(deliveries):
        spark.createDataFrame(rows, feeds.LANDING_SCHEMA).coalesce(1).write.parquet(
            f"{folder}/d{i}")
    for _ in range(2):
        lines = feeds.read_stream(spark, f"{folder}/*", feeds.LANDING_SCHEMA, max_files=1)
        feeds.ingest_files(spark, lines, "orders", f"{work}/raw", f"{work}/ledger", f"{work}/ck")
    rows = spark.read.parquet(f"{work}/raw").collect()
    assert [(r["order_id"], r["status"], r["_ingested_at"]) for r in rows] == [("1", "pending", a1)]


def test_landing_monitor_over_batches(spark):
    folder = tempfile.mkdtemp(prefix="mon-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="monw-", dir="/tmp")
    a1, a2 = dt.datetime(2025, 1, 16, 1), dt.datetime(2025, 1, 17, 1)
    # Made-up landing lines for the test: one file delivered twice, one products file.
    deliveries = [
        [("orders_a.csv", 1, "h", a1), ("orders_a.csv", 2, "x", a1), ("orders_a.csv", 3, "y", a1)],
        [("orders_a.csv", 1, "h", a2), ("orders_a.csv", 2, "x", a2),
         ("products_b.csv", 1, "h", a2), ("products_b.csv", 2, "p", a2)],
    ]
    for i, rows in enumerate(deliveries):
        spark.createDataFrame(rows, feeds.LANDING_SCHEMA).coalesce(1).write.parquet(
            f"{folder}/d{i}")
    for _ in range(2):
        lines = feeds.read_stream(spark, f"{folder}/*", feeds.LANDING_SCHEMA, max_files=1)
        feeds.monitor_landing(spark, lines, f"{work}/deliveries", f"{work}/ck")
    got = {r["feed"]: tuple(r)[1:] for r in feeds.landing_summary(spark, f"{work}/deliveries").collect()}
    assert got == {"orders": (2, 1, 1, 2, a2), "products": (1, 1, 0, 1, a2)}


def test_landing_monitor_counts_late_and_split_deliveries(spark):
    folder = tempfile.mkdtemp(prefix="mon-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="monw-", dir="/tmp")
    new, old = dt.datetime(2025, 3, 1), dt.datetime(2025, 1, 1)
    # Made-up landing lines: a delivery in two parts, and one that arrived two months before.
    for i, rows in enumerate([[("orders_a.csv", 1, "h", new), ("orders_a.csv", 2, "x", new)],
                              [("orders_a.csv", 3, "y", new)],
                              [("orders_b.csv", 1, "h", old), ("orders_b.csv", 2, "z", old)]]):
        spark.createDataFrame(rows, feeds.LANDING_SCHEMA).coalesce(1).write.parquet(f"{folder}/d{i}")
        lines = feeds.read_stream(spark, f"{folder}/*", feeds.LANDING_SCHEMA, max_files=1)
        feeds.monitor_landing(spark, lines, f"{work}/deliveries", f"{work}/ck")
    got = feeds.landing_summary(spark, f"{work}/deliveries").collect()
    assert [tuple(r) for r in got] == [("orders", 2, 2, 0, 3, new)]


def _ingest(spark, deliveries):
    """Raw rows after each part of ``deliveries`` has come in a micro-batch of its own."""
    folder = tempfile.mkdtemp(prefix="land-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="ing-", dir="/tmp")
    seen = []
    for i, rows in enumerate(deliveries):
        spark.createDataFrame(rows, feeds.LANDING_SCHEMA).coalesce(1).write.parquet(f"{folder}/d{i}")
        lines = feeds.read_stream(spark, f"{folder}/*", feeds.LANDING_SCHEMA, max_files=1)
        feeds.ingest_files(spark, lines, "orders", f"{work}/raw", f"{work}/ledger", f"{work}/ck")
        got = feeds.ingested_rows(spark, "orders", f"{work}/raw", f"{work}/ledger").collect()
        seen.append(sorted((r["order_id"], r["_ingested_at"]) for r in got))
    return seen


def test_split_deliveries_load_whole_or_not_at_all(spark):
    t1, t2 = dt.datetime(2025, 1, 16, 1), dt.datetime(2025, 1, 17, 1)
    # Made-up lines: file a comes in three parts, b turns out malformed in its second part, c has only a
    # header at first and is delivered again with a row, and a's second delivery comes in between.
    good = "{},C,P,2025-01-15,,pending,1,2,0,x"
    seen = _ingest(spark, [
        [("orders_a.csv", 1, "h", t1), ("orders_a.csv", 2, good.format(1), t1),
         ("orders_b.csv", 2, good.format(7), t1), ("orders_c.csv", 1, "h", t1)],
        [("orders_a.csv", 3, good.format(2), t1), ("orders_b.csv", 3, "too,short", t1)],
        [("orders_a.csv", 2, good.format(8), t2), ("orders_c.csv", 2, good.format(9), t2)],
        [("orders_a.csv", 4, good.format(3), t1), ("orders_b.csv", 4, good.format(6), t1)],
    ])
    assert seen == [[("1", t1), ("7", t1)], [("1", t1), ("2", t1)], [("1", t1), ("2", t1)],
                    [("1", t1), ("2", t1), ("3", t1)]]


def test_replayed_batch_adds_no_row_without_a_key(spark):
    work = tempfile.mkdtemp(prefix="up-", dir="/tmp")
    folder = tempfile.mkdtemp(prefix="src-", dir="/tmp")
    _files(spark, folder, BATCHES[:2])
    for checkpoint in ("first", "again"):  # a new checkpoint makes the stream repeat all its batches
        feeds.upsert_stream(spark, _stream(spark, folder), "orders", f"{work}/silver",
                            f"{work}/{checkpoint}")
        assert feeds.current_silver(spark, f"{work}/silver").where("order_id is null").count() == 1
