"""Structured Streaming jobs over raw tables that arrive as Parquet files.

A source is every file named ``<table>*.parquet`` in the input folder, read with
the declared schema, so new files landing next to the first are picked up by
the next trigger. Each micro-batch is handed to an idempotent writer
(``operators.incremental``): progress lives in the checkpoint, a restarted query
replays only the batch it had not committed, and a replayed batch supersedes its
earlier attempt. Nothing is dropped for lateness: duplicates are found against
the whole history of the sink, not within a watermark.

Each ``run_*`` job processes everything available (``availableNow``) and then
returns the sink as a DataFrame. Calling it again resumes from the checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import expressions as X
from ..operators import cleaning, incremental
from ..operators.cleaning import with_clean_tables
from ..session import dataset_key, storage_root
from ..sources import schemas
from ..sources.tables import committed_batches, publish_batch


def stream_root(spark: SparkSession, base_dir: str, job: str) -> str:
    return os.path.join(storage_root(spark), "streams", dataset_key(base_dir), job)


def read_stream(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Stream every ``<table>*.parquet`` file of ``base_dir``, declared schema."""
    return (spark.readStream.schema(schemas.RAW_SCHEMAS[table])
            .parquet(os.path.join(base_dir, f"{table}*.parquet")))


def start_stream(df: DataFrame, root: str, handle_batch, name: str, continuous: bool = False,
                 output_mode: str = "append") -> StreamingQuery:
    """Drive ``df`` through ``handle_batch(batch_df, batch_id)`` with a checkpoint under ``root``.

    ``continuous=False`` processes what is available and ends; ``True`` looks for new files every
    minute until the returned query is stopped.
    """
    writer = (df.writeStream.queryName(f"{name}_{os.path.basename(os.path.dirname(root))}").outputMode(output_mode)
              .option("checkpointLocation", os.path.join(root, "checkpoint"))
              .foreachBatch(handle_batch))
    return (writer.trigger(processingTime="1 minute") if continuous else writer.trigger(availableNow=True)).start()


def run_to_completion(df: DataFrame, root: str, handle_batch, name: str) -> None:
    """Process everything available, then return."""
    start_stream(df, root, handle_batch, name).awaitTermination()


def _empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


# Lines: insert-only merge on the whole row.

def _lines_job(spark: SparkSession, base_dir: str, job: str) -> DataFrame:
    root = stream_root(spark, base_dir, job)

    def handle(batch: DataFrame, batch_id: int) -> None:
        incremental.insert_new_lines(batch.sparkSession, batch, root, batch_id)

    run_to_completion(read_stream(spark, base_dir, "raw_lines"), root, handle, job)
    lines = incremental.current_lines(spark, root)
    return lines if lines is not None else _empty(spark, schemas.LINES)


def run_lines_incremental_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge newly arrived raw line files into the lines table; reruns change nothing."""
    return _lines_job(spark, base_dir, "lines_incremental_merge")


def run_stream_clean_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean order lines as a stream into the lines sink (repeats never written twice)."""
    return _lines_job(spark, base_dir, "stream_clean_lines")


# Deliveries: upsert keyed by order.

def _deliveries_job(spark: SparkSession, base_dir: str, job: str) -> DataFrame:
    root = stream_root(spark, base_dir, job)

    def handle(batch: DataFrame, batch_id: int) -> None:
        incremental.upsert_deliveries(batch.sparkSession, batch, root, batch_id)

    run_to_completion(read_stream(spark, base_dir, "raw_deliveries"), root, handle, job)
    current = incremental.current_deliveries(spark, root)
    return current if current is not None else _empty(spark, schemas.DELIVERIES)


def run_deliveries_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert newly arrived delivery records into the deliveries table, keyed by order."""
    return _deliveries_job(spark, base_dir, "deliveries_upsert")


def run_stream_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type delivery records as a stream; the sink keeps one current row per order."""
    return _deliveries_job(spark, base_dir, "stream_deliveries")


def _sum_deltas(spark: SparkSession, root: str, log: str, keys: list[str], measures: list[str]) -> DataFrame | None:
    deltas = committed_batches(spark, root, log)
    if deltas is None:
        return None
    return deltas.groupBy(*keys).agg(*[F.sum(m).cast("long").alias(m) for m in measures])


# Hourly items: rollup deltas from the newly inserted lines of each batch.

HOURLY_SCHEMA = "window_start timestamp_ntz, n_items bigint, n_orders bigint"


def run_stream_hourly_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and orders per one-hour window of order time, updated as (late) lines arrive.

    Per batch: the lines not seen before are inserted into the lines log; their
    (window, order) pairs not seen before go to a pairs log; the counts of both
    are appended as deltas. The result sums the deltas per window.
    """
    job = "stream_hourly_items"
    root = stream_root(spark, base_dir, job)

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        added = incremental.insert_new_lines(s, batch, root, batch_id)
        windowed = added.withColumn("window_start", F.window("order_time", "1 hour").getField("start"))
        keyed = windowed.select("window_start", "order_id",
                                incremental.month_key(F.col("window_start")).alias("window_month"))
        pairs = incremental.insert_new_rows(s, keyed, root, "pairs_log", batch_id, "window_month")
        items = windowed.groupBy("window_start").agg(F.count(F.lit(1)).alias("n_items"),
                                                     F.lit(0).cast("long").alias("n_orders"))
        orders = pairs.groupBy("window_start").agg(F.lit(0).cast("long").alias("n_items"),
                                                   F.count(F.lit(1)).alias("n_orders"))
        publish_batch(items.unionByName(orders), root, "hourly_deltas", batch_id)

    run_to_completion(read_stream(spark, base_dir, "raw_lines"), root, handle, job)
    out = _sum_deltas(spark, root, "hourly_deltas", ["window_start"], ["n_items", "n_orders"])
    return out if out is not None else _empty(spark, HOURLY_SCHEMA)


# Courier status: each order counted once, on its first arrival.

COURIER_STATUS_SCHEMA = "courier_id bigint, n_assigned bigint, n_delivered bigint, n_cancelled bigint"


def run_stream_courier_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running assigned, delivered and cancelled counts per courier; repeats count once.

    The orders counted so far are streaming state: a batch looks up its own orders only.
    """
    job = "stream_courier_status"
    root = stream_root(spark, base_dir, job)
    records = read_stream(spark, base_dir, "raw_deliveries").select(
        "order_id", "courier_id", X.nullify_sentinels("cancellation").isNull().alias("ok")).dropDuplicates(["order_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        deltas = batch.groupBy("courier_id").agg(
            F.count(F.lit(1)).alias("n_assigned"), F.count_if("ok").alias("n_delivered"),
            F.count_if(~F.col("ok")).alias("n_cancelled"))
        publish_batch(deltas, root, "courier_deltas", batch_id)

    run_to_completion(records, root, handle, job)
    out = _sum_deltas(spark, root, "courier_deltas", ["courier_id"], ["n_assigned", "n_delivered", "n_cancelled"])
    return out if out is not None else _empty(spark, COURIER_STATUS_SCHEMA)


# Daily revenue: a stream-stream join of lines and delivered records.

DAILY_REVENUE_SCHEMA = "order_date date, n_orders bigint, n_items bigint, revenue bigint"


def run_stream_daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily delivered orders, lines and revenue from two streams joined on the order.

    The lines and the delivered orders seen so far are kept in logs, so a line or a delivery
    arriving arbitrarily late still finds its partner. A batch joins its new lines with all
    delivered orders, and the earlier lines with its newly delivered orders: each line counts once.
    """
    job = "stream_daily_revenue"
    root = stream_root(spark, base_dir, job)
    block = incremental.order_block(F.col("order_id")).alias("order_block")
    lines = cleaning.nullify_lines(read_stream(spark, base_dir, "raw_lines"))
    records = read_stream(spark, base_dir, "raw_deliveries").where(X.nullify_sentinels("cancellation").isNull())
    both = lines.unionByName(records.select("order_id", F.lit(True).alias("delivered")), allowMissingColumns=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        batch = batch.where(F.col("order_id").isNotNull())
        added = incremental.insert_new_rows(s, batch.where(F.col("delivered").isNull()).select(*cleaning.LINE_COLUMNS, block),
                                            root, "lines_log", batch_id, "order_block")
        orders = incremental.insert_new_rows(s, batch.where("delivered").select("order_id", block),
                                             root, "delivered_orders_log", batch_id, "order_block")

        def earlier(log: str, like: DataFrame, near: DataFrame) -> DataFrame:
            return incremental.earlier_rows(s, root, log, batch_id, like.schema, near, "order_block")
        matched = (added.join(orders.unionByName(earlier("delivered_orders_log", orders, added)), "order_id", "left_semi")
                   .unionByName(earlier("lines_log", added, orders).join(orders, "order_id", "left_semi")))
        counts = matched.groupBy("order_id", "order_block", F.to_date("order_time").alias("order_date")).agg(
            F.count(F.lit(1)).alias("n_items"), F.sum(X.line_price("product_id")).alias("revenue"))
        path = publish_batch(counts, root, "day_orders_log", batch_id, partition_by=["order_block"])
        counts = s.read.schema(counts.schema).parquet(path)
        known = earlier("day_orders_log", counts, counts).select(
            F.col("order_id").alias("known_id"), F.col("order_date").alias("known_date")).distinct()
        same = (F.col("order_id") == F.col("known_id")) & F.col("order_date").eqNullSafe(F.col("known_date"))
        deltas = counts.join(known, same, "left").groupBy("order_date").agg(
            F.count_if(F.col("known_id").isNull()).alias("n_orders"), F.sum("n_items").alias("n_items"),
            F.sum("revenue").alias("revenue"))
        publish_batch(deltas, root, "daily_deltas", batch_id)

    run_to_completion(both, root, handle, job)
    out = _sum_deltas(spark, root, "daily_deltas", ["order_date"], ["n_orders", "n_items", "revenue"])
    return out if out is not None else _empty(spark, DAILY_REVENUE_SCHEMA)


# Order board: both inputs in one stream; each batch logs what it adds to its orders.

ORDER_STATUS_SCHEMA = "order_id bigint, order_time timestamp_ntz, n_items bigint, courier_id bigint, status string"
ORDER_CHANGES_SCHEMA = ("order_id bigint, order_time timestamp_ntz, n_items bigint, courier_id bigint, assigned boolean, "
                        "cancellation string")


def _merge_order_changes(changes: DataFrame) -> DataFrame:
    """One row an order from any number of partial ones, in any order."""
    return changes.groupBy("order_id").agg(
        F.min("order_time").alias("order_time"), F.sum("n_items").alias("n_items"), F.max("courier_id").alias("courier_id"),
        F.max("assigned").alias("assigned"), F.max("cancellation").alias("cancellation"))


def start_order_status(spark: SparkSession, base_dir: str, continuous: bool = True) -> StreamingQuery:
    """Keep the order board current as lines and delivery records arrive, in any order.

    Each distinct line counts once, however late it is repeated: a batch inserts its new lines
    into the lines log and writes what they and its delivery records add to their orders. The
    caller can await or stop the query; a later start on the same storage goes on from there.
    """
    lines = read_stream(spark, base_dir, "raw_lines")
    records = read_stream(spark, base_dir, "raw_deliveries").select(
        "order_id", "courier_id", X.nullify_sentinels("cancellation").alias("cancellation"), F.lit(True).alias("assigned"))
    root = stream_root(spark, base_dir, "stream_order_status")

    def handle(batch: DataFrame, batch_id: int) -> None:
        new_lines = batch.where(F.col("assigned").isNull()).select(*cleaning.LINE_COLUMNS)
        added = incremental.insert_new_lines(batch.sparkSession, new_lines, root, batch_id)
        items = added.select("order_id", "order_time", F.lit(1).cast("long").alias("n_items"))
        given = batch.where("assigned").select(
            "order_id", F.lit(0).cast("long").alias("n_items"), "courier_id", "assigned", "cancellation")
        publish_batch(_merge_order_changes(items.unionByName(given, allowMissingColumns=True)), root, "order_changes_log", batch_id)

    return start_stream(lines.unionByName(records, allowMissingColumns=True), root, handle, "stream_order_status", continuous)


def current_order_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order board: each order as all batches so far leave it."""
    root = stream_root(spark, base_dir, "stream_order_status")
    rows = committed_batches(spark, root, "order_changes_log", schema=ORDER_CHANGES_SCHEMA)
    if rows is None:
        return _empty(spark, ORDER_STATUS_SCHEMA)
    status = (F.when(F.col("assigned").isNull(), "open").when(F.col("cancellation").isNull(), "delivered")
              .otherwise("cancelled"))
    return _merge_order_changes(rows).select("order_id", "order_time", "n_items", "courier_id", status.alias("status"))


def run_stream_order_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bring the order board up to date with all files that have arrived, and return it."""
    start_order_status(spark, base_dir, continuous=False).awaitTermination()
    return current_order_status(spark, base_dir)


# Reference SQL (DuckDB) for the final state of the sinks.

STREAM_HOURLY_ITEMS_SQL = with_clean_tables("""
SELECT date_trunc('hour', order_time) AS window_start, count(*) AS n_items, count(DISTINCT order_id) AS n_orders
FROM lines GROUP BY 1""")
STREAM_COURIER_STATUS_SQL = with_clean_tables("""
SELECT courier_id, count(*) AS n_assigned,
  count(*) FILTER (WHERE cancellation IS NULL) AS n_delivered,
  count(*) FILTER (WHERE cancellation IS NOT NULL) AS n_cancelled
FROM deliveries GROUP BY courier_id""")
STREAM_ORDER_STATUS_SQL = with_clean_tables("""
SELECT order_id, l.order_time, coalesce(l.n_items, 0) AS n_items, d.courier_id,
  CASE WHEN d.order_id IS NULL THEN 'open' WHEN d.cancellation IS NULL THEN 'delivered' ELSE 'cancelled' END AS status
FROM (SELECT order_id, min(order_time) AS order_time, count(*) AS n_items FROM lines GROUP BY order_id) l
FULL JOIN deliveries d USING (order_id)""")
