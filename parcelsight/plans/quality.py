"""Data-quality reports: dangling references, repeats, conflicting and orphan ratings.

Each report aggregates the big side before it meets a small lookup, so a hot
key (a busy courier, the house account) is combined map-side and never lands
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import expressions as X
from ..operators.cleaning import with_clean_tables
from ..operators.incremental import latest_ratings
from ..sources import schemas
from ..sources.tables import Tables


def orders_without_delivery(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Orders with lines but no delivery record, one row per (order, customer, order time)."""
    per = lines.groupBy("order_id", "customer_id", "order_time").agg(F.count(F.lit(1)).alias("n_items"))
    return per.join(deliveries.select("order_id"), "order_id", "left_anti")


def deliveries_without_lines(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivery records whose order has no lines. The lines side is reduced to its
    distinct order ids first, so a busy order's lines are collapsed map-side."""
    return (deliveries.join(lines.select("order_id").distinct(), "order_id", "left_anti")
            .select("order_id", "courier_id", "cancellation"))


def unknown_product_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose product id is NULL or not in products, per product id."""
    per = lines.groupBy("product_id", "order_id").agg(F.count(F.lit(1)).alias("n"))
    unknown = per.join(products.select("product_id"), "product_id", "left_anti")
    return unknown.groupBy("product_id").agg(F.sum("n").cast("long").alias("n_lines"),
                                             F.count(F.lit(1)).alias("n_orders"))


def unregistered_couriers(deliveries: DataFrame, couriers: DataFrame) -> DataFrame:
    """Couriers named on deliveries but missing from the register, with their delivery count."""
    per = (deliveries.filter(F.col("courier_id").isNotNull())
           .groupBy("courier_id").agg(F.count(F.lit(1)).alias("n_deliveries")))
    return per.join(couriers.select("courier_id"), "courier_id", "left_anti")


def pickup_before_order(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Deliveries picked up before the order time, with how many seconds early."""
    pairs = lines.select("order_id", "order_time").distinct()
    d = deliveries.filter(F.col("pickup_time").isNotNull()).select("order_id", "courier_id", "pickup_time")
    j = pairs.join(d, "order_id").filter(F.col("pickup_time") < F.col("order_time"))
    return j.select("order_id", "courier_id", "order_time", "pickup_time",
                    X.seconds_between("pickup_time", "order_time").alias("seconds_early"))


def repeated_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct rows (NULLs equal) of each named raw table."""
    parts = []
    for name, df in tables.items():
        counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("c"))
        parts.append(counted.agg(F.sum("c").cast("long").alias("n_rows"),
                                 F.count(F.lit(1)).alias("n_distinct"))
                     .select(F.lit(name).alias("table_name"), "n_rows", "n_distinct"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conflicting_ratings(ratings: DataFrame) -> DataFrame:
    """Orders with two or more distinct valid scores."""
    valid = ratings.filter(F.col("rating").between(1, 5)).select("order_id", "rating").distinct()
    return (valid.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_scores"),
                                          F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"))
            .filter(F.col("n_scores") >= 2))


def ratings_without_delivery(ratings: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Distinct ratings of orders with no delivery or a cancelled one."""
    r = ratings.select("order_id", "rating").distinct()
    d = deliveries.select("order_id", F.lit(True).alias("has_delivery"), "cancellation")
    j = r.join(d, "order_id", "left")
    status = (F.when(F.col("has_delivery").isNull(), F.lit("no delivery"))
              .when(F.col("cancellation").isNotNull(), F.lit("cancelled")))
    return j.select("order_id", "rating", status.alias("status")).filter(F.col("status").isNotNull())


# Jobs over a folder of raw tables.

def run_orders_without_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return orders_without_delivery(t.lines, t.deliveries)


def run_deliveries_without_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return deliveries_without_lines(t.lines, t.deliveries)


def run_unknown_product_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return unknown_product_lines(t.lines, t.products)


def run_unregistered_couriers(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return unregistered_couriers(t.deliveries, t.couriers)


def run_pickup_before_order(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pickup_before_order(t.lines, t.deliveries)


def run_repeated_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return repeated_rows({name: t.raw(name) for name in ["raw_lines", "raw_deliveries", "ratings", "couriers"]})


def run_conflicting_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return conflicting_ratings(Tables(spark, base_dir).raw("ratings"))


def run_ratings_without_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return ratings_without_delivery(t.raw("ratings"), t.deliveries)


def run_ratings_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current rating per order: its last valid score in arrival order, across
    every ``ratings*.parquet`` file of the folder."""
    ratings = spark.read.schema(schemas.RATINGS).parquet(f"{base_dir}/ratings*.parquet")
    return latest_ratings(ratings)


# Reference SQL (DuckDB).

ORDERS_WITHOUT_DELIVERY_SQL = with_clean_tables("""
SELECT order_id, customer_id, order_time, count(*) AS n_items FROM lines
WHERE order_id NOT IN (SELECT order_id FROM deliveries) GROUP BY ALL""")
DELIVERIES_WITHOUT_LINES_SQL = with_clean_tables("""
SELECT order_id, courier_id, cancellation FROM deliveries WHERE order_id NOT IN (SELECT order_id FROM lines)""")
UNKNOWN_PRODUCT_LINES_SQL = with_clean_tables("""
SELECT product_id, count(*) AS n_lines, count(DISTINCT order_id) AS n_orders FROM lines
WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products) GROUP BY product_id""")
UNREGISTERED_COURIERS_SQL = with_clean_tables("""
SELECT courier_id, count(*) AS n_deliveries FROM deliveries
WHERE courier_id IS NOT NULL AND courier_id NOT IN (SELECT courier_id FROM couriers WHERE courier_id IS NOT NULL)
GROUP BY courier_id""")
PICKUP_BEFORE_ORDER_SQL = with_clean_tables("""
SELECT DISTINCT l.order_id, d.courier_id, l.order_time, d.pickup_time,
  (epoch(l.order_time) - epoch(d.pickup_time))::BIGINT AS seconds_early
FROM lines l JOIN deliveries d ON d.order_id = l.order_id WHERE d.pickup_time < l.order_time""")
REPEATED_ROWS_SQL = """
SELECT 'raw_lines' AS table_name, (SELECT count(*) FROM raw_lines) AS n_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_lines)) AS n_distinct
UNION ALL SELECT 'raw_deliveries', (SELECT count(*) FROM raw_deliveries),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_deliveries))
UNION ALL SELECT 'ratings', (SELECT count(*) FROM ratings), (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings))
UNION ALL SELECT 'couriers', (SELECT count(*) FROM couriers), (SELECT count(*) FROM (SELECT DISTINCT * FROM couriers))
"""
CONFLICTING_RATINGS_SQL = """
SELECT order_id, count(DISTINCT rating) AS n_scores, min(rating) AS min_rating, max(rating) AS max_rating
FROM ratings WHERE rating BETWEEN 1 AND 5 GROUP BY order_id HAVING count(DISTINCT rating) >= 2
"""
RATINGS_WITHOUT_DELIVERY_SQL = with_clean_tables("""
SELECT DISTINCT r.order_id, r.rating,
  CASE WHEN d.order_id IS NULL THEN 'no delivery' ELSE 'cancelled' END AS status
FROM ratings r LEFT JOIN deliveries d ON d.order_id = r.order_id
WHERE d.order_id IS NULL OR d.cancellation IS NOT NULL""")
