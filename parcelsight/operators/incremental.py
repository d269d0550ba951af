"""Incremental maintenance of the cleaned tables from batches of new raw rows.

Targets are append logs of micro-batches (see ``sources.tables.publish_batch``):
batch ``n`` is written once per attempt and a replay supersedes the earlier
attempt, so rerunning a batch after a failure changes nothing. Batch ids come
from Structured Streaming, which records the files each batch read in its
checkpoint and replays only the last uncommitted batch after a restart.

* ``insert_new_lines``: insert-only merge on the whole row. A row belongs to the
  lowest batch that holds it; batch ``n`` keeps its rows that no earlier batch
  holds. The lookup reads only the order months present in the batch: the log
  is partitioned by month and the semi join on it lets dynamic partition
  pruning skip every other month.
* ``upsert_deliveries``: keyed by ``order_id``; the current row of an order is
  the one from its newest batch, resolved when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources import schemas
from ..sources.tables import committed_batches, publish_batch
from . import cleaning

LINES_LOG = "lines_log"
DELIVERIES_LOG = "deliveries_log"
DELIVERIES_QUARANTINE_LOG = "deliveries_quarantine_log"


def month_key(ts) -> F.Column:
    """yyyymm of a timestamp or date: the partition key of the append logs. Months keep
    the number of folders small while a batch of mostly recent rows still reads
    only a few of them."""
    return F.date_format(ts, "yyyyMM").cast("int")


def order_block(order_id) -> F.Column:
    """One of 16 groups of orders, for logs that are looked up by order. Ids close to each other
    share a block, so a batch of recent orders reads few of them; any ids stay within 16."""
    return F.pmod(F.floor(order_id / F.lit(100_000)), F.lit(16)).cast("int")


def _with_order_month(df: DataFrame) -> DataFrame:
    return df.withColumn("order_month", month_key(F.col("order_time")))


def insert_new_rows(spark: SparkSession, batch: DataFrame, root: str, log: str, batch_id: int,
                    partition_column: str) -> DataFrame:
    """Append the distinct rows of ``batch`` that no earlier batch of ``log`` holds.

    Rows are compared on all columns, NULLs equal. Only the partitions of
    ``partition_column`` present in the batch are read from the log. Returns the
    rows this batch added, as written.
    """
    batch = batch.distinct()
    columns = batch.columns
    earlier = committed_batches(spark, root, log, schema=batch.schema, before=batch_id)
    if earlier is not None:
        keys = batch.select(partition_column).distinct()
        relevant = earlier.join(keys, partition_column, "left_semi")
        same = [batch[c].eqNullSafe(relevant[c]) for c in columns]
        batch = batch.join(relevant, same, "left_anti")
    path = publish_batch(batch, root, log, batch_id, partition_by=[partition_column])
    return spark.read.schema(batch.schema).parquet(path).select(*columns)


def earlier_rows(spark: SparkSession, root: str, log: str, batch_id: int, schema, near: DataFrame,
                 partition_column: str) -> DataFrame:
    """Rows of ``log`` from batches before ``batch_id``, read only from the partitions present in ``near``."""
    rows = committed_batches(spark, root, log, schema=schema, before=batch_id)
    if rows is None:
        return spark.createDataFrame([], schema)
    present = [r[0] for r in near.select(partition_column).distinct().collect()]
    return rows.where(F.col(partition_column).isin(present)).select(*schema.names)


def insert_new_lines(spark: SparkSession, raw_batch: DataFrame, root: str, batch_id: int,
                     log: str = LINES_LOG) -> DataFrame:
    """Clean one batch of raw lines and append the rows no earlier batch holds.

    Returns the lines this batch added, for callers that maintain rollups from them.
    """
    batch = _with_order_month(cleaning.clean_lines(raw_batch))
    added = insert_new_rows(spark, batch, root, log, batch_id, "order_month")
    return added.select(*cleaning.LINE_COLUMNS)


LINES_LOG_SCHEMA = T.StructType(schemas.LINES.fields + [T.StructField("order_month", T.IntegerType())])


def current_lines(spark: SparkSession, root: str, log: str = LINES_LOG) -> DataFrame | None:
    """The merged lines table: every committed batch's inserted rows."""
    rows = committed_batches(spark, root, log, schema=LINES_LOG_SCHEMA)
    return None if rows is None else rows.select(*cleaning.LINE_COLUMNS)


def upsert_deliveries(spark: SparkSession, raw_batch: DataFrame, root: str, batch_id: int,
                      log: str = DELIVERIES_LOG, quarantine_log: str = DELIVERIES_QUARANTINE_LOG) -> None:
    """Type one batch of delivery records and append it; quarantine unparseable measures."""
    typed = cleaning.typed_deliveries(raw_batch)
    publish_batch(typed.select(*cleaning.DELIVERY_COLUMNS), root, log, batch_id)
    bad = typed.filter(F.size("bad_fields") > 0).select(
        "order_id", "courier_id",
        F.col("pickup_time_raw").alias("pickup_time"), F.col("distance_raw").alias("distance"),
        F.col("duration_raw").alias("duration"), F.col("cancellation_raw").alias("cancellation"), "bad_fields")
    publish_batch(bad, root, quarantine_log, batch_id)


def current_deliveries(spark: SparkSession, root: str, log: str = DELIVERIES_LOG) -> DataFrame | None:
    """One row per order: the record from the order's newest batch."""
    rows = committed_batches(spark, root, log, schema=schemas.DELIVERIES)
    if rows is None:
        return None
    rest = [c for c in cleaning.DELIVERY_COLUMNS if c != "order_id"]
    newest = rows.groupBy("order_id").agg(F.max_by(F.struct(*rest), F.col("batch_id")).alias("r"))
    return newest.select("order_id", *[F.col(f"r.{c}").alias(c) for c in rest])


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One current rating per order: its last valid score in arrival order.

    Arrival order is the file (by modification time, then name) and the row's
    position in it, read from the Parquet file metadata.
    """
    r = ratings.select("order_id", "rating", "_metadata.file_modification_time", "_metadata.file_name",
                       "_metadata.row_index")
    valid = r.filter(F.col("rating").between(1, 5))
    pos = F.struct("file_modification_time", "file_name", "row_index")
    per_order = valid.groupBy("order_id").agg(
        F.max_by("rating", pos).alias("rating"),
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("rating").alias("n_scores"))
    return per_order
