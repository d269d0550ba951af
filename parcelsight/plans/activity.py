"""When customers order: distinct customers of any period, sittings, and the time until they return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.cleaning import with_clean_tables
from ..sources.tables import Tables, current_table, publish_table
from .preparation import tables_root

PERIODS = (1, 7, 30)  # days
SUMMARIES = "customer_days"
SESSION_GAP = "30 minutes"


def summarize_days(raw_lines: DataFrame) -> DataFrame:
    """One row per order date with a HyperLogLog sketch of its customers.

    A sketch has a few kilobytes at most, however many customers it counts, and sketches can be
    merged: what they estimate together counts a customer of several days once.
    """
    return raw_lines.groupBy(F.to_date("order_time").alias("activity_date")).agg(
        F.hll_sketch_agg("customer_id").alias("customers"))


def store_summaries(spark: SparkSession, root: str, raw_lines: DataFrame, add: bool = False) -> DataFrame:
    """Store the daily summaries of ``raw_lines`` under ``root`` and return the stored table.

    With ``add`` they are merged into what is stored, so late lines need no second look at the
    earlier ones; dates that they do not touch keep their summaries as they are.
    """
    new = summarize_days(raw_lines)
    stored = current_table(spark, root, SUMMARIES) if add else None
    if stored is not None:
        touched = stored.join(new.select("activity_date"), "activity_date", "left_semi").unionByName(new)
        new = (touched.groupBy("activity_date").agg(F.hll_union_agg("customers").alias("customers"))
               .unionByName(stored.join(new.select("activity_date"), "activity_date", "left_anti")))
    publish_table(new.coalesce(1), root, SUMMARIES)  # one short row a day
    return current_table(spark, root, SUMMARIES)


def active_customers(summaries: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """Per date from the first to the last: distinct customers of the periods (in days) that end with it,
    estimated from the daily summaries alone."""
    ends = summaries.agg(F.min("activity_date").alias("first"), F.max("activity_date").alias("last")).where("first is not null")
    dates = ends.select(F.explode(F.sequence("first", "last")).alias("activity_date"))
    # Each day's sketch counts towards the dates on which it is still in the longest period.
    later = summaries.select("customers", "activity_date", F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))).alias("age")).select(
        F.date_add("activity_date", F.col("age")).alias("activity_date"), "customers", "age")
    merged = later.groupBy("activity_date").agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("customers")))).alias(f"customers_{n}d") for n in periods])
    return dates.join(merged, "activity_date", "left").select(
        "activity_date", *[F.coalesce(f"customers_{n}d", F.lit(0)).cast("long").alias(f"customers_{n}d") for n in periods])


def customer_sessions(lines: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """A customer's lines in sittings: each line follows the one before by at most ``gap``.

    Lines are compared within a customer's day first. What a day inherits from those before it
    is found on one row a day, so a customer with very many lines is spread over many tasks.
    """
    pause = F.expr(f"interval {gap}")
    day = Window.partitionBy("customer_id", "order_date").orderBy("order_time")
    before = F.lag("order_time").over(day)
    rows = (lines.select("customer_id", "order_id", "order_time", F.to_date("order_time").alias("order_date"))
            .withColumn("opens", F.when(F.col("order_time") > before + pause, F.col("order_time"))))
    days = rows.groupBy("customer_id", "order_date").agg(
        F.min("order_time").alias("first"), F.max("order_time").alias("last"), F.max("opens").alias("opens"))
    history = Window.partitionBy("customer_id").orderBy("order_date")
    follows = F.col("first") <= F.lag("last").over(history) + pause
    days = days.withColumn("own", F.when(F.coalesce(follows, F.lit(False)), None).otherwise(F.col("first")))
    carried = F.last(F.coalesce("opens", "own"), ignorenulls=True).over(history.rowsBetween(Window.unboundedPreceding, -1))
    days = days.select(F.col("customer_id").alias("c"), F.col("order_date").alias("d"), F.coalesce("own", carried).alias("day_start"))
    same_day = F.col("customer_id").eqNullSafe(F.col("c")) & F.col("order_date").eqNullSafe(F.col("d"))
    start = F.coalesce("opened", "day_start").alias("session_start")
    return (rows.withColumn("opened", F.max("opens").over(day.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
            .join(days, same_day).groupBy("customer_id", start)
            .agg(F.max("order_time").alias("session_end"), F.count_distinct("order_id").alias("n_orders"),
                 F.count(F.lit(1)).alias("n_items")))


def time_to_next_order(raw_lines: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the days until a customer orders again.

    The wait after a customer's last order has not ended yet; it counts as long as it has been
    observed. Orders are counted per customer and date first, so a customer brings no more rows
    to a task than there are dates.
    """
    orders = raw_lines.groupBy("customer_id", "order_id").agg(F.to_date(F.min("order_time")).alias("day"))
    days = orders.groupBy("customer_id", "day").agg(F.count(F.lit(1)).alias("n"))
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    today = days.agg(F.max("day")).scalar()
    waits = days.withColumn("next", following).select(F.explode(F.array(
        F.struct(F.lit(0).alias("days"), (F.col("n") - 1).alias("n"), (F.col("n") - 1).alias("ended")),
        F.struct(F.datediff(F.coalesce("next", today), "day").alias("days"), F.lit(1).cast("long").alias("n"),
                 F.col("next").isNotNull().cast("long").alias("ended")))).alias("wait")).select("wait.*")
    lengths = waits.groupBy("days").agg(F.sum("n").alias("n"), F.sum("ended").alias("n_returned"))
    # One row a length from here on, as many as there are dates at most.
    longer = Window.orderBy(F.desc("days"))
    at_risk = lengths.withColumn("n_at_risk", F.sum("n").over(longer)).where("n_returned > 0")
    stayed = F.product(1 - F.col("n_returned") / F.col("n_at_risk")).over(Window.orderBy("days"))
    return at_risk.select("days", "n_at_risk", "n_returned", stayed.alias("share_not_returned"))


# Jobs over a folder of raw tables.

def run_active_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summarise every date anew, store the summaries and answer from them."""
    return active_customers(store_summaries(spark, tables_root(spark, base_dir), Tables(spark, base_dir).raw("raw_lines")))


def run_customer_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_sessions(Tables(spark, base_dir).lines)


def run_time_to_next_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return time_to_next_order(Tables(spark, base_dir).raw("raw_lines"))


# Reference SQL (DuckDB).

CUSTOMER_SESSIONS_SQL = with_clean_tables("""
SELECT customer_id, min(order_time) AS session_start, max(order_time) AS session_end,
  count(DISTINCT order_id) AS n_orders, count(*) AS n_items
FROM (
  SELECT *, sum(opens) OVER (PARTITION BY customer_id ORDER BY order_time) AS session_no
  FROM (
    SELECT *, CASE WHEN order_time <= lag(order_time) OVER (PARTITION BY customer_id ORDER BY order_time)
      + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
    FROM lines))
GROUP BY customer_id, session_no""")
TIME_TO_NEXT_ORDER_SQL = """
WITH orders AS (SELECT customer_id, order_id, min(order_time)::DATE AS day FROM raw_lines GROUP BY 1, 2),
waits AS (
  SELECT day, lead(day) OVER (PARTITION BY customer_id ORDER BY day, order_id) AS next_day FROM orders),
lengths AS (
  SELECT coalesce(next_day, (SELECT max(day) FROM orders)) - day AS days, next_day IS NOT NULL AS ended FROM waits),
counts AS (SELECT days, count(*) AS n, count(*) FILTER (WHERE ended) AS n_returned FROM lengths GROUP BY days),
risks AS (SELECT days, n_returned, sum(n) OVER (ORDER BY days DESC) AS n_at_risk FROM counts)
SELECT days::INTEGER AS days, n_at_risk, n_returned,
  product(1 - n_returned / n_at_risk) OVER (ORDER BY days) AS share_not_returned
FROM risks WHERE n_returned > 0"""
