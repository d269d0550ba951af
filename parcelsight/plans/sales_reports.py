"""Revenue at every level, what late records changed in it, and what price changes did to sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import expressions as X
from ..operators.cleaning import with_clean_tables
from ..sources.tables import Tables
from .common import delivered_lines
from .orders import DELIVERED_LINES_CTE

REPORT_TIME = "6 hours"  # after midnight
PRICE_DAYS = 28


def revenue_subtotals(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered lines and revenue by week, product and courier, with every subtotal and the total.

    Lines are summed at the finest level first; the subtotals then grow with its combinations,
    not with the lines.
    """
    keys = {"week": "week_start", "product": "product_id", "courier": "courier_id"}
    finest = (delivered_lines(lines, deliveries, "courier_id")
              .groupBy(F.to_date(F.date_trunc("week", "order_time")).alias("week_start"), "product_id", "courier_id")
              .agg(F.count(F.lit(1)).alias("n"), F.sum(X.line_price("product_id")).alias("paid")))
    chosen = F.concat_ws(",", *[F.when(F.grouping(column) == 0, name) for name, column in keys.items()])
    return (finest.cube(*keys.values()).agg(chosen.alias("chosen"), F.sum("n").alias("n_items"), F.sum("paid").cast("long").alias("revenue"))
            .select(F.when(F.col("chosen") == "", "total").otherwise(F.col("chosen")).alias("level"), *keys.values(), "n_items", "revenue"))


def morning_report_corrections(lines: DataFrame, deliveries: DataFrame, arrivals: DataFrame,
                               report_time: str = REPORT_TIME) -> DataFrame:
    """Per order date: revenue that the next morning's report could know, and what came to it later.

    An order is in the report if all its records had been received by then. Lines are summed per
    order and date, and arrivals reduced to the last one of an order, before the two meet.
    """
    per_order = delivered_lines(lines.groupBy("order_id", F.to_date("order_time").alias("order_date"))
                                .agg(F.sum(X.line_price("product_id")).alias("paid")), deliveries)
    complete = arrivals.groupBy("order_id").agg(F.max("received_at").alias("complete_at"))
    report = F.date_add("order_date", 1).cast("timestamp_ntz") + F.expr(f"interval {report_time}")
    in_time = F.coalesce(F.col("complete_at") <= report, F.lit(False))
    reported, final = F.sum(F.when(in_time, F.col("paid")).otherwise(0)).cast("long"), F.sum("paid").cast("long")
    return per_order.join(complete, "order_id", "left").groupBy("order_date").agg(
        reported.alias("reported_revenue"), final.alias("final_revenue"), (final - reported).alias("correction"),
        F.count_distinct(F.when(~in_time, F.col("order_id"))).alias("n_late_orders"))


def price_change_effect(lines: DataFrame, prices: DataFrame, n_days: int = PRICE_DAYS) -> DataFrame:
    """A product's lines in the ``n_days`` before and from each price change, and its share of all lines.

    The lines are counted per product and date first; all that follows has a row a day at most.
    """
    daily = lines.groupBy(F.col("product_id").cast("long").alias("product_id"), F.to_date("order_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"))
    known = Window.partitionBy("product_id").orderBy("valid_from")
    changes = (prices.groupBy("product_id", "valid_from").agg(F.max("price").alias("new_price"))
               .withColumn("old_price", F.lag("new_price").over(known)))
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    changes = changes.where((F.col("old_price") != F.col("new_price"))
                            & (F.date_sub("valid_from", n_days) >= span.select("first").scalar())
                            & (F.date_add("valid_from", n_days - 1) <= span.select("last").scalar()))
    days = changes.select("*", F.explode(F.sequence(F.date_sub("valid_from", n_days), F.date_add("valid_from", n_days - 1))).alias("day"))
    everything = daily.groupBy("day").agg(F.sum("n").alias("n_all"))
    after = F.col("day") >= F.col("valid_from")

    def total(count: str, period) -> F.Column:
        return F.sum(F.when(period, F.coalesce(count, F.lit(0))).otherwise(0))
    sums = (days.join(daily, ["product_id", "day"], "left").join(everything, "day", "left")
            .groupBy("product_id", "valid_from", "old_price", "new_price")
            .agg(total("n", ~after).alias("n_before"), total("n", after).alias("n_after"),
                 total("n_all", ~after).alias("all_before"), total("n_all", after).alias("all_after")))
    return sums.select("product_id", "valid_from", "old_price", "new_price", "n_before", "n_after",
                       F.try_divide("n_before", "all_before").alias("share_before"), F.try_divide("n_after", "all_after").alias("share_after"))


# Jobs over a folder of raw tables.

def run_revenue_subtotals(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue_subtotals(t.lines, t.deliveries)


def run_morning_report_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return morning_report_corrections(t.lines, t.deliveries, t.raw("arrivals"))


def run_price_change_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return price_change_effect(t.lines, t.raw("prices"))


# Reference SQL (DuckDB).

REVENUE_SUBTOTALS_SQL = with_clean_tables("""
SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(week_start) = 0 THEN 'week' END,
    CASE WHEN grouping(product_id) = 0 THEN 'product' END, CASE WHEN grouping(courier_id) = 0 THEN 'courier' END), ''), 'total') AS level,
  week_start, product_id, courier_id, count(*) AS n_items, sum(CASE WHEN product_id = 1 THEN 12 ELSE 10 END)::BIGINT AS revenue
FROM (
  SELECT date_trunc('week', order_time)::DATE AS week_start, product_id, courier_id
  FROM lines JOIN deliveries USING (order_id) WHERE cancellation IS NULL)
GROUP BY CUBE (week_start, product_id, courier_id) HAVING count(*) > 0""")
MORNING_REPORT_CORRECTIONS_SQL = with_clean_tables("""
SELECT order_date, sum(CASE WHEN in_time THEN paid ELSE 0 END)::BIGINT AS reported_revenue, sum(paid)::BIGINT AS final_revenue,
  final_revenue - reported_revenue AS correction, count(DISTINCT order_id) FILTER (WHERE NOT in_time) AS n_late_orders
FROM (
  SELECT order_id, order_time::DATE AS order_date, CASE WHEN product_id = 1 THEN 12 ELSE 10 END AS paid,
    coalesce(complete_at <= order_time::DATE + INTERVAL 30 HOUR, false) AS in_time
  FROM lines JOIN deliveries USING (order_id)
  LEFT JOIN (SELECT order_id, max(received_at) AS complete_at FROM arrivals GROUP BY order_id) USING (order_id)
  WHERE cancellation IS NULL)
GROUP BY order_date""")
PRICE_CHANGE_EFFECT_SQL = with_clean_tables("""
SELECT c.product_id, valid_from, old_price, new_price,
  count(*) FILTER (WHERE l.product_id = c.product_id AND day < valid_from) AS n_before,
  count(*) FILTER (WHERE l.product_id = c.product_id AND day >= valid_from) AS n_after,
  n_before / nullif(count(day) FILTER (WHERE day < valid_from), 0) AS share_before,
  n_after / nullif(count(day) FILTER (WHERE day >= valid_from), 0) AS share_after
FROM (
  SELECT product_id, valid_from, new_price, lag(new_price) OVER (PARTITION BY product_id ORDER BY valid_from) AS old_price
  FROM (SELECT product_id, valid_from, max(price) AS new_price FROM prices GROUP BY 1, 2)) c
LEFT JOIN (SELECT product_id, order_time::DATE AS day FROM lines) l ON day BETWEEN valid_from - 28 AND valid_from + 27
WHERE old_price <> new_price AND valid_from - 28 >= (SELECT min(order_time)::DATE FROM lines)
  AND valid_from + 27 <= (SELECT max(order_time)::DATE FROM lines)
GROUP BY ALL""")
