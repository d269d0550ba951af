"""Alerts for orders that still lack a delivery record after a set time.

The intake's log is read as a stream in the order in which records were received. The latest
record seen is the clock. Spark's streaming state holds when each order's first line and its
first delivery record came, for good, so a line that arrives very late neither starts a new
wait nor repeats an alert. A batch sends the alerts whose time ran out since the batch before;
orders whose time is not up yet are handed from batch to batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.tables import batch_rows, committed_batches, publish_batch
from .jobs import read_stream, start_stream, stream_root

MAX_WAIT = "36 hours"
JOB = "missing_delivery_alerts"
ALERT_SCHEMA = "order_id bigint, first_received_at timestamp_ntz, alert_at timestamp_ntz"
WAITING_SCHEMA = "order_id bigint, first_received_at timestamp_ntz, delivered_at timestamp_ntz"
CLOCK_SCHEMA = "latest timestamp_ntz"


def split_by_clock(orders: DataFrame, before, now, max_wait: str = MAX_WAIT) -> tuple[DataFrame, DataFrame]:
    """Alerts that fall due after ``before`` and ahead of ``now``, and the orders still waiting at ``now``.

    ``orders`` has one row per order with when its first line and its first delivery record came.
    ``before`` is None for the first batch.
    """
    timed = orders.where("first_received_at is not null").withColumn(
        "alert_at", F.col("first_received_at") + F.expr(f"interval {max_wait}"))
    missing = timed.where(F.col("delivered_at").isNull() | (F.col("delivered_at") > F.col("alert_at")))
    now = F.lit(now).cast("timestamp_ntz")
    due = missing.where(F.col("alert_at") < now)
    if before is not None:  # what fell due earlier was decided then
        due = due.where(F.col("alert_at") >= F.lit(before).cast("timestamp_ntz"))
    return (due.select("order_id", "first_received_at", "alert_at"),
            missing.where(F.col("alert_at") >= now).select("order_id", "first_received_at", "delivered_at"))


def start_missing_delivery_alerts(spark: SparkSession, base_dir: str, max_wait: str = MAX_WAIT,
                                  continuous: bool = True) -> StreamingQuery:
    """Watch the intake's log and add alerts as their time runs out. The caller can await or stop the
    query; a later start on the same storage goes on from there."""
    root = stream_root(spark, base_dir, JOB)

    def received(source: str):
        return F.min(F.when(F.col("source") == source, F.col("received_at")))
    orders = read_stream(spark, base_dir, "arrivals").groupBy("order_id").agg(
        received("line").alias("first_received_at"), received("delivery").alias("delivered_at"),
        F.max("received_at").alias("latest"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        batch.persist()
        try:
            clock = batch_rows(s, root, "clock", batch_id - 1, CLOCK_SCHEMA)
            before = clock.first()[0] if clock is not None else None
            now = max(filter(None, [before, batch.agg(F.max("latest")).first()[0]]), default=None)
            changed, waiting = batch.drop("latest"), batch_rows(s, root, "waiting", batch_id - 1, WAITING_SCHEMA)
            if waiting is not None:
                changed = changed.unionByName(waiting.join(changed, "order_id", "left_anti"))
            alerts, still = split_by_clock(changed, before, now, max_wait)
            publish_batch(alerts, root, "alerts", batch_id)
            publish_batch(still, root, "waiting", batch_id, merge=False)
            publish_batch(s.createDataFrame([(now,)], CLOCK_SCHEMA).coalesce(1), root, "clock", batch_id, merge=False)
        finally:
            batch.unpersist()

    return start_stream(orders, root, handle, JOB, continuous, "update")


def current_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every alert sent so far."""
    rows = committed_batches(spark, stream_root(spark, base_dir, JOB), "alerts", schema=ALERT_SCHEMA)
    return spark.createDataFrame([], ALERT_SCHEMA) if rows is None else rows.drop("batch_id")


def run_missing_delivery_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Process all records that have arrived, and return every alert sent so far."""
    start_missing_delivery_alerts(spark, base_dir, continuous=False).awaitTermination()
    return current_alerts(spark, base_dir)


# Reference SQL (DuckDB).

MISSING_DELIVERY_ALERTS_SQL = """
SELECT order_id, first_received_at, alert_at
FROM (
  SELECT order_id, min(received_at) FILTER (WHERE source = 'line') AS first_received_at,
    first_received_at + INTERVAL 36 HOUR AS alert_at, min(received_at) FILTER (WHERE source = 'delivery') AS delivered_at
  FROM arrivals GROUP BY order_id)
WHERE first_received_at IS NOT NULL AND (delivered_at IS NULL OR delivered_at > alert_at)
  AND alert_at < (SELECT max(received_at) FROM arrivals)"""
