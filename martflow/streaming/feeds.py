"""Structured Streaming jobs: file ingestion, silver upserts, live daily revenue, landing monitor.

Every job reads a folder of Parquet files as a file stream (``pathGlobFilter`` narrows it
to one table's files), keeps its progress in a checkpoint, and writes through
``foreachBatch`` into tables versioned or partitioned by micro-batch id. A micro-batch that
is replayed after a failure rewrites exactly what it wrote before, so restarts neither lose
nor duplicate data. ``run_available`` processes everything that has arrived and stops
(``availableNow``); the same functions run continuously with a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martflow.functions.aggregates import MONEY
from martflow.operators.incremental import (
    BUCKET,
    merge_into_buckets,
    upsert_keep_newer,
    with_bucket,
)
from martflow.plans import staging
from martflow.plans.silver import silver_table
from martflow.schemas import raw_schema
from martflow.sources import landing, tables

LANDING_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
])


def read_stream(spark: SparkSession, folder: str, schema: T.StructType,
                file_glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """A file stream over the Parquet files in ``folder`` (optionally only those matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def read_table_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A file stream over a stored table: all part files of a folder, or the one file it is."""
    if tables.is_folder(spark, path):
        return read_stream(spark, path, schema)
    folder, _, name = path.rpartition("/")
    return read_stream(spark, folder, schema, name)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                  checkpoint: str) -> None:
    """Process every available input through ``handler`` once, then stop."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:09d}"


def _read_before(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """Everything written under ``root`` by micro-batches before ``batch_id``."""
    names = [n for n in tables.list_names(spark, root) if n.startswith("batch=")]
    done = [n for n in names if int(n.split("=")[1]) < batch_id
            and tables.exists(spark, f"{root}/{n}/_SUCCESS")]
    if not done:
        return None
    return spark.read.parquet(*[f"{root}/{n}" for n in sorted(done)])


# ---- file ingestion ---------------------------------------------------------------------------

def ingest_files(spark: SparkSession, lines: DataFrame, feed: str, raw_root: str,
                 ledger_root: str, checkpoint: str) -> None:
    """Append each newly arrived ``feed`` file to the raw table exactly once.

    ``lines`` is a stream of landing lines; a delivery may be spread over any number of micro-batches.
    Micro-batch ``b`` stores its rows and an entry for every delivery it saw under ``.../batch=b``, so a
    replayed batch overwrites its own output. Rows that can never count are not stored: those of files
    already found malformed or first delivered before. Read the table with ``ingested_rows``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows, entries = landing.delivery_parts(batch, feed)
        entries.write.mode("overwrite").parquet(_batch_path(ledger_root, batch_id))
        known = _read_before(spark, ledger_root, batch_id + 1)
        _of_deliveries(rows, landing.counted_deliveries(known)).write.mode("overwrite").parquet(
            _batch_path(raw_root, batch_id))

    run_available(lines, handle, checkpoint)


def _of_deliveries(rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    same = ((F.col("_source_file") == F.col("file_name"))
            & (F.col("_ingested_at") == F.col("arrived_at")))
    return rows.join(deliveries, same, "left_semi")


def ingested_rows(spark: SparkSession, feed: str, raw_root: str, ledger_root: str) -> DataFrame:
    """The raw rows that ``ingest_files`` has loaded so far.

    A later part of a delivery may turn out malformed, and an earlier delivery may come later: the
    entries of all micro-batches decide which rows count.
    """
    everything = 1 << 62
    rows = _read_before(spark, raw_root, everything)
    if rows is None:
        return spark.createDataFrame([], raw_schema(feed))
    entries = _read_before(spark, ledger_root, everything)
    return _of_deliveries(rows, landing.counted_deliveries(entries))


# ---- silver upserts -----------------------------------------------------------------------------

def upsert_stream(spark: SparkSession, raw: DataFrame, feed: str, target_root: str,
                  checkpoint: str) -> None:
    """Carry a stream of raw rows into a silver table, one upsert per micro-batch.

    Each micro-batch is deduplicated and typed like the full build and added to the table as the rows
    of its batch id. Per key, readers take the row that wins in the order of the deduplication, so
    the result does not depend on how rows were split into batches. A replayed batch replaces its
    own rows, those without a key included.
    """
    table = silver_table(spark, feed, target_root, by_recency=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write_run(staging.stage(batch, feed, with_recency=True), batch_id)

    run_available(raw, handle, checkpoint)


def current_silver(spark: SparkSession, target_root: str, feed: str = "orders") -> DataFrame:
    """The silver table maintained by ``upsert_stream``, without its bookkeeping column."""
    return silver_table(spark, feed, target_root, by_recency=True).rows().drop("_recency")


# ---- live daily revenue ------------------------------------------------------------------------

def _contribution(rows: DataFrame, sign: int) -> DataFrame:
    revenue = F.when(F.col("status") == "RETURNED", -F.col("net_amount")).otherwise(
        F.col("net_amount")).cast(MONEY)
    return rows.select(
        "order_date",
        (revenue * sign).alias("revenue_sum"),
        F.when(revenue.isNotNull(), F.lit(sign)).otherwise(F.lit(0)).alias("revenue_values"),
        F.lit(sign).alias("order_count"))


def daily_revenue_stream(spark: SparkSession, raw: DataFrame, state_root: str, daily_root: str,
                         checkpoint: str) -> None:
    """Keep revenue and order counts per order day current as raw orders stream in.

    The order state (one row per order id text, rows with a NULL id left out) lives in hash
    buckets of that text, and holds only what day totals and later versions need. For micro-batch
    ``b``, the orders whose winning row changes give day deltas (the old row's contribution
    subtracted, the new one's added, so a return moves the order's amount from plus to minus); the
    rewritten buckets and then the deltas are computed from the pre-batch state and staged under
    ``b`` before the buckets are swapped in. A replayed batch that finds its deltas only redoes the
    swap, so the day totals stay exact. Only touched buckets are rewritten; the daily figures are
    the sum of the per-batch day deltas.
    """
    data = f"{state_root}/data"

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = f"{state_root}/_staged/batch={batch_id:09d}"
        deltas_at = f"{daily_root}/batch={batch_id:09d}"
        if not tables.exists(spark, f"{deltas_at}/_SUCCESS"):
            rows = staging.stage(batch.filter(F.col("order_id").isNotNull()), "orders", with_recency=True)
            rows = rows.select(F.col("_recency.order_id").alias("order_key"), "order_id", "order_date",
                               "status", "net_amount", "_recency")
            delta = tables.replace(with_bucket(rows, "order_key"), f"{staged}/delta")
            changes = _contribution(delta, 1)
            if tables.exists(spark, f"{data}/_SUCCESS"):
                touched = [r[0] for r in delta.select(BUCKET).distinct().collect()]
                stored = spark.read.schema(delta.schema).parquet(data).filter(F.col(BUCKET).isin(touched))
                merged = upsert_keep_newer(stored, delta, "order_key", "_recency")
                (merged.select(*delta.columns).hint("rebalance", BUCKET)
                 .write.mode("overwrite").partitionBy(BUCKET).parquet(f"{staged}/merged"))
                old = stored.join(delta.select("order_key"), "order_key", "left_semi")
                merged = spark.read.schema(delta.schema).parquet(f"{staged}/merged")
                won = delta.join(merged.select("order_key", "_recency"), ["order_key", "_recency"], "left_semi")
                replaced = old.join(won.select("order_key"), "order_key", "left_semi")
                changes = _contribution(won, 1).unionByName(_contribution(replaced, -1))
            (changes.groupBy("order_date")
             .agg(F.sum("revenue_sum").alias("revenue_sum"),
                  F.sum("revenue_values").alias("revenue_values"),
                  F.sum("order_count").alias("order_count"))
             .write.mode("overwrite").parquet(deltas_at))
        swap = spark.read.parquet(f"{staged}/delta")
        if tables.exists(spark, f"{staged}/merged"):
            swap = spark.read.schema(swap.schema).parquet(f"{staged}/merged")
        else:  # the first batch is the whole state
            swap = swap.hint("rebalance", BUCKET)
        swap = swap.write.mode("overwrite")
        if tables.exists(spark, f"{data}/_SUCCESS"):
            swap = swap.option("partitionOverwriteMode", "dynamic")
        swap.partitionBy(BUCKET).parquet(data)

    run_available(raw, handle, checkpoint)


def daily_revenue(spark: SparkSession, daily_root: str) -> DataFrame:
    """The current daily figures: revenue (NULL when no value counted) and order count."""
    deltas = spark.read.parquet(daily_root).drop("batch")
    daily = (deltas.groupBy("order_date")
             .agg(F.sum("revenue_sum").alias("revenue_sum"),
                  F.sum("revenue_values").alias("revenue_values"),
                  F.sum("order_count").alias("order_count")))
    return (daily.filter(F.col("order_count") != 0)
            .select("order_date",
                    F.when(F.col("revenue_values") > 0, F.col("revenue_sum"))
                    .cast("double").alias("revenue"),
                    F.col("order_count").cast("bigint").alias("order_count")))


# ---- landing monitor ---------------------------------------------------------------------------

def monitor_landing(spark: SparkSession, lines: DataFrame, deliveries_root: str,
                    checkpoint: str) -> None:
    """Count the lines of arriving landing files per delivery (file name and arrival time).

    Each micro-batch stores its own counts under its id, so a replay rewrites them. A delivery
    counts however late it comes and however many micro-batches it is spread over.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("file_name", "arrived_at")
         .agg(F.count(F.when(F.col("line_no") > 1, F.lit(1))).alias("data_lines"))
         .write.mode("overwrite").parquet(_batch_path(deliveries_root, batch_id)))

    run_available(lines, handle, checkpoint)


def landing_summary(spark: SparkSession, deliveries_root: str) -> DataFrame:
    """Per feed: deliveries, distinct files, redelivered files, data lines of first deliveries, last arrival."""
    d = (spark.read.parquet(deliveries_root).groupBy("file_name", "arrived_at")
         .agg(F.sum("data_lines").alias("data_lines"))
         .withColumn("feed", landing.feed_of(F.col("file_name"))))
    per_file = (d.groupBy("feed", "file_name")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.min_by("data_lines", "arrived_at").alias("first_lines"),
                     F.max("arrived_at").alias("last")))
    return (per_file.groupBy("feed")
            .agg(F.sum("n").cast("bigint").alias("deliveries"),
                 F.count(F.lit(1)).cast("bigint").alias("files"),
                 F.count(F.when(F.col("n") > 1, F.lit(1))).cast("bigint").alias("redelivered_files"),
                 F.sum("first_lines").cast("bigint").alias("data_lines"),
                 F.max("last").alias("last_arrived_at")))
