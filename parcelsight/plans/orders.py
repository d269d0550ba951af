"""Order volume metrics: items, orders, product mix, modifiers, hour and weekday volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import expressions as X
from ..operators.cleaning import with_clean_tables
from ..sources.tables import Tables
from .common import delivered, delivered_lines


def items_ordered(lines: DataFrame) -> DataFrame:
    """Number of lines, cancelled orders included."""
    return lines.agg(F.count(F.lit(1)).alias("n_items"))


def unique_orders(lines: DataFrame) -> DataFrame:
    """Number of distinct orders that have lines."""
    return lines.agg(F.count_distinct("order_id").alias("n_orders"))


def delivered_by_courier(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered orders that have at least one line, per courier. The lines side is
    reduced to distinct order ids (combined map-side) before the semi join."""
    with_lines = delivered(deliveries).join(lines.select("order_id").distinct(), "order_id", "left_semi")
    return with_lines.groupBy("courier_id").agg(F.count(F.lit(1)).alias("n_orders"))


def delivered_by_product(lines: DataFrame, deliveries: DataFrame, products: DataFrame) -> DataFrame:
    """Delivered lines per known product (counted before the name lookup)."""
    counts = delivered_lines(lines, deliveries).groupBy("product_id").agg(F.count(F.lit(1)).alias("n_items"))
    return (counts.join(products, "product_id").select("product_id", "product_name", "n_items")
            .orderBy("product_name", "product_id"))


def customer_product_mix(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines per customer and product name, all orders."""
    per_id = lines.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    named = per_id.join(products, "product_id")
    return named.groupBy("customer_id", "product_name").agg(F.sum("n").alias("n_items"))


def items_per_delivered_order(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Size of every delivered order (lines with a product), largest first."""
    return (delivered_lines(lines, deliveries).groupBy("order_id")
            .agg(F.count("product_id").alias("n_items"))
            .orderBy(F.col("n_items").desc(), "order_id"))


def changes_by_customer(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered lines per customer without any modifier, and with at least one."""
    unchanged = F.col("exclusions").isNull() & F.col("extras").isNull()
    return (delivered_lines(lines, deliveries).groupBy("customer_id").agg(
        F.sum(F.when(unchanged, 1).otherwise(0)).cast("long").alias("n_unchanged"),
        F.sum(F.when(unchanged, 0).otherwise(1)).cast("long").alias("n_changed")))


def both_modifiers(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered lines with both exclusions and extras, per order."""
    both = lines.filter(F.col("exclusions").isNotNull() & F.col("extras").isNotNull())
    return (delivered_lines(both, deliveries).groupBy("order_id", "customer_id")
            .agg(F.count("product_id").alias("n_items")))


def volume_by_hour(lines: DataFrame) -> DataFrame:
    """Lines per hour of the day of the order time, busiest first."""
    return (lines.groupBy(F.hour("order_time").alias("order_hour"))
            .agg(F.count(F.lit(1)).alias("n_items"))
            .orderBy(F.col("n_items").desc(), "order_hour"))


def volume_by_weekday(lines: DataFrame) -> DataFrame:
    """Lines per weekday name (padded to 9 characters), busiest first."""
    return (lines.groupBy(X.weekday_name("order_time").alias("weekday"))
            .agg(F.count(F.lit(1)).alias("n_items"))
            .orderBy(F.col("n_items").desc(), "weekday"))


# Jobs over a folder of raw tables.

def run_items_ordered(spark: SparkSession, base_dir: str) -> DataFrame:
    return items_ordered(Tables(spark, base_dir).lines)


def run_unique_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return unique_orders(Tables(spark, base_dir).lines)


def run_delivered_by_courier(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return delivered_by_courier(t.lines, t.deliveries)


def run_delivered_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return delivered_by_product(t.lines, t.deliveries, t.products)


def run_customer_product_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return customer_product_mix(t.lines, t.products)


def run_items_per_delivered_order(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return items_per_delivered_order(t.lines, t.deliveries)


def run_changes_by_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return changes_by_customer(t.lines, t.deliveries)


def run_both_modifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return both_modifiers(t.lines, t.deliveries)


def run_volume_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return volume_by_hour(Tables(spark, base_dir).lines)


def run_volume_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    return volume_by_weekday(Tables(spark, base_dir).lines)


# Reference SQL (DuckDB) stating each result independently of the Spark plan.

DELIVERED_LINES_CTE = """
delivered_lines AS (
  SELECT l.*, d.courier_id, d.pickup_time, d.distance, d.duration
  FROM lines l JOIN deliveries d ON d.order_id = l.order_id
  WHERE d.cancellation IS NULL)
"""

ITEMS_ORDERED_SQL = with_clean_tables("SELECT count(*) AS n_items FROM lines")
UNIQUE_ORDERS_SQL = with_clean_tables("SELECT count(DISTINCT order_id) AS n_orders FROM lines")
DELIVERED_BY_COURIER_SQL = with_clean_tables("""
SELECT courier_id, count(DISTINCT order_id) AS n_orders FROM delivered_lines GROUP BY courier_id""",
                                             DELIVERED_LINES_CTE)
DELIVERED_BY_PRODUCT_SQL = with_clean_tables("""
SELECT l.product_id, p.product_name, count(*) AS n_items
FROM delivered_lines l JOIN products p ON p.product_id = l.product_id
GROUP BY l.product_id, p.product_name""", DELIVERED_LINES_CTE)
CUSTOMER_PRODUCT_MIX_SQL = with_clean_tables("""
SELECT l.customer_id, p.product_name, count(*) AS n_items
FROM lines l JOIN products p ON p.product_id = l.product_id
GROUP BY l.customer_id, p.product_name""")
ITEMS_PER_DELIVERED_ORDER_SQL = with_clean_tables("""
SELECT order_id, count(product_id) AS n_items FROM delivered_lines GROUP BY order_id""", DELIVERED_LINES_CTE)
CHANGES_BY_CUSTOMER_SQL = with_clean_tables("""
SELECT customer_id,
  sum(CASE WHEN exclusions IS NULL AND extras IS NULL THEN 1 ELSE 0 END)::BIGINT AS n_unchanged,
  sum(CASE WHEN exclusions IS NOT NULL OR extras IS NOT NULL THEN 1 ELSE 0 END)::BIGINT AS n_changed
FROM delivered_lines GROUP BY customer_id""", DELIVERED_LINES_CTE)
BOTH_MODIFIERS_SQL = with_clean_tables("""
SELECT order_id, customer_id, count(product_id) AS n_items FROM delivered_lines
WHERE exclusions IS NOT NULL AND extras IS NOT NULL GROUP BY order_id, customer_id""", DELIVERED_LINES_CTE)
VOLUME_BY_HOUR_SQL = with_clean_tables("""
SELECT hour(order_time)::INTEGER AS order_hour, count(*) AS n_items FROM lines GROUP BY 1""")
VOLUME_BY_WEEKDAY_SQL = with_clean_tables("""
SELECT rpad(dayname(order_time), 9, ' ') AS weekday, count(*) AS n_items FROM lines GROUP BY 1""")
