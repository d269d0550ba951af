"""The wide order table, and money and sign-ups counted once where the older reports count by line or ISO week."""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import expressions as X
from ..operators.cleaning import with_clean_tables
from ..session import dataset_key, storage_root
from ..sources.tables import Tables, current_table, publish_table
from .common import delivered_lines, order_line_counts
from .couriers import DELIVERY_SUMMARY_SQL, delivery_summary
from .ingredients import LINE_MODIFIERS_CTE
from .orders import DELIVERED_LINES_CTE
from .pricing import RATE_PER_KM, known_extras

START_DATE = "2021-01-01"
ORDER_TABLE = ("order_id bigint, customer_id bigint, order_time timestamp_ntz, status string, n_items bigint, "
               "n_changed_items bigint, amount bigint, courier_id bigint, pickup_time timestamp_ntz, "
               "pickup_minutes double, distance double, duration int, rating double")


def order_table(lines: DataFrame, deliveries: DataFrame, ratings: DataFrame, ingredients: DataFrame,
                max_charged: int = 2) -> DataFrame:
    """One row for each order with lines or a delivery: its lines, delivery, amount and mean rating.

    The amount is what the lines of a delivered order pay: their price and one unit for each
    known extra, ``max_charged`` at most. All three sides are one row an order when they meet.
    """
    charged = F.least(known_extras(ingredients), F.lit(max_charged))
    placed = lines.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"), F.min("order_time").alias("order_time"),
        F.count(F.lit(1)).alias("n_items"),
        F.count_if(F.col("exclusions").isNotNull() | F.col("extras").isNotNull()).alias("n_changed_items"),
        F.sum(X.line_price("product_id") + charged).alias("amount"))
    rated = ratings.groupBy("order_id").agg(F.avg("rating").alias("rating"))
    status = (F.when(F.col("assigned").isNull(), "open").when(F.col("cancellation").isNull(), "delivered")
              .otherwise("cancelled"))
    amount = F.when(status == "delivered", F.coalesce("amount", F.lit(0))).otherwise(F.lit(0))
    return (placed.join(deliveries.withColumn("assigned", F.lit(True)), "order_id", "full").join(rated, "order_id", "left")
            .select("order_id", "customer_id", "order_time", status.alias("status"),
                    F.coalesce("n_items", F.lit(0)).alias("n_items"),
                    F.coalesce("n_changed_items", F.lit(0)).alias("n_changed_items"), amount.cast("long").alias("amount"),
                    "courier_id", "pickup_time", (X.seconds_between("order_time", "pickup_time") / 60).alias("pickup_minutes"),
                    "distance", "duration", "rating"))


def delivery_summary_with_rating(lines: DataFrame, deliveries: DataFrame, ratings: DataFrame) -> DataFrame:
    """The delivery summary, once for each valid rating of the order; NULL if it has none."""
    return delivery_summary(lines, deliveries).join(ratings, "order_id", "left").select(
        "customer_id", "order_id", "courier_id", "rating", "order_time", "pickup_time", "pickup_minutes", "duration",
        "speed_kmh", "n_items")


def net_revenue_per_order(lines: DataFrame, deliveries: DataFrame, rate_per_km: Decimal = RATE_PER_KM) -> DataFrame:
    """Revenue minus courier pay, where each delivered order's distance is paid once."""
    agg = delivered_lines(order_line_counts(lines), deliveries, "distance").agg(
        F.sum("price").cast("long").alias("revenue"), F.sum(X.distance_decimal("distance")).alias("km"))
    pay = F.when(F.col("revenue").isNotNull(),
                 F.coalesce(X.round_decimal(F.col("km") * F.lit(rate_per_km), 1), F.lit(0).cast("decimal(18,1)")))
    return agg.select("revenue", pay.alias("courier_pay"), (F.col("revenue") - pay).cast("decimal(18,1)").alias("net_revenue"))


def revenue_at_list_prices(lines: DataFrame, deliveries: DataFrame, prices: DataFrame) -> DataFrame:
    """Delivered lines and revenue per product at the price that held on the order date.

    Lines before a product's first price, or without one, pay the fixed price. Lines are counted
    per product and day before they meet the price list.
    """
    sold = (delivered_lines(lines, deliveries).groupBy("product_id", F.to_date("order_time").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("n")))
    listed = prices.groupBy(F.col("product_id").alias("listed_id"), "valid_from").agg(F.max("price").alias("price"))
    next_from = F.lead("valid_from").over(Window.partitionBy("listed_id").orderBy("valid_from"))
    listed = listed.withColumn("valid_until", next_from)
    holds = ((F.col("product_id") == F.col("listed_id")) & (F.col("order_date") >= F.col("valid_from"))
             & (F.col("valid_until").isNull() | (F.col("order_date") < F.col("valid_until"))))
    paid = F.coalesce("price", X.line_price("product_id").cast("decimal(8,2)"))
    return sold.join(listed, holds, "left").groupBy("product_id").agg(
        F.sum("n").alias("n_items"), F.sum(F.when(F.col("price").isNull(), F.col("n")).otherwise(0)).alias("n_unlisted"),
        F.sum(F.col("n").cast("decimal(18,0)") * paid).cast("decimal(18,2)").alias("revenue"))


def signups_from_start_date(couriers: DataFrame, start_date: str = START_DATE) -> DataFrame:
    """Distinct couriers per week, in weeks of seven days counted from ``start_date`` both ways."""
    into_week = F.pmod(F.date_diff("registration_date", F.lit(start_date).cast("date")), F.lit(7))
    return (couriers.groupBy(F.date_sub("registration_date", into_week).alias("week_start"))
            .agg(F.count_distinct("courier_id").alias("n_signups")).select("n_signups", "week_start"))


# Jobs over a folder of raw tables.

def run_build_order_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the order table as a new version, which replaces an earlier one for readers, and read it."""
    t = Tables(spark, base_dir)
    root = os.path.join(storage_root(spark), "tables", dataset_key(base_dir))
    publish_table(order_table(t.lines, t.deliveries, t.ratings, t.ingredients), root, "order_table")
    return current_table(spark, root, "order_table", ORDER_TABLE)


def run_delivery_summary_with_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return delivery_summary_with_rating(t.lines, t.deliveries, t.ratings)


def run_net_revenue_per_order(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return net_revenue_per_order(t.lines, t.deliveries)


def run_revenue_at_list_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue_at_list_prices(t.lines, t.deliveries, t.raw("prices"))


def run_signups_from_start_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return signups_from_start_date(Tables(spark, base_dir).couriers)


# Reference SQL (DuckDB).

BUILD_ORDER_TABLE_SQL = with_clean_tables("""
SELECT order_id, l.customer_id, l.order_time,
  CASE WHEN d.order_id IS NULL THEN 'open' WHEN d.cancellation IS NULL THEN 'delivered' ELSE 'cancelled' END AS status,
  coalesce(l.n_items, 0) AS n_items, coalesce(l.n_changed, 0) AS n_changed_items,
  CASE WHEN d.order_id IS NOT NULL AND d.cancellation IS NULL THEN coalesce(l.amount, 0) ELSE 0 END::BIGINT AS amount,
  d.courier_id, d.pickup_time, (epoch(d.pickup_time) - epoch(l.order_time)) / 60 AS pickup_minutes, d.distance, d.duration,
  (SELECT avg(rating) FROM valid_ratings r WHERE r.order_id = coalesce(l.order_id, d.order_id)) AS rating
FROM (SELECT order_id, min(customer_id) AS customer_id, min(order_time) AS order_time, count(*) AS n_items,
        count(*) FILTER (WHERE exclusions IS NOT NULL OR extras IS NOT NULL) AS n_changed,
        sum(CASE WHEN product_id = 1 THEN 12 ELSE 10 END + least(2, coalesce(k, 0))) AS amount
      FROM lines_n LEFT JOIN (SELECT line_id, count(DISTINCT ingredient_id) AS k FROM line_mods
        WHERE kind = 'extra' AND ingredient_id IN (SELECT ingredient_id FROM ingredients) GROUP BY line_id) USING (line_id)
      GROUP BY order_id) l
FULL JOIN deliveries d USING (order_id)""", LINE_MODIFIERS_CTE)
DELIVERY_SUMMARY_WITH_RATING_SQL = f"""
SELECT s.customer_id, s.order_id, s.courier_id, r.rating, s.order_time, s.pickup_time, s.pickup_minutes, s.duration, s.speed_kmh, s.n_items
FROM ({DELIVERY_SUMMARY_SQL}) s
LEFT JOIN (SELECT DISTINCT order_id, rating FROM ratings WHERE rating BETWEEN 1 AND 5) r ON r.order_id = s.order_id"""
NET_REVENUE_PER_ORDER_SQL = with_clean_tables("""
SELECT revenue, pay AS courier_pay, CAST(revenue - pay AS DECIMAL(18,1)) AS net_revenue
FROM (SELECT sum(price)::BIGINT AS revenue,
        CASE WHEN count(*) > 0 THEN CAST(round(coalesce(sum(CAST(distance AS DECIMAL(18,6))), 0) * 0.30, 1) AS DECIMAL(18,1)) END AS pay
      FROM (SELECT order_id, any_value(distance) AS distance, sum(CASE WHEN product_id = 1 THEN 12 ELSE 10 END) AS price
            FROM delivered_lines GROUP BY order_id))""", DELIVERED_LINES_CTE)
REVENUE_AT_LIST_PRICES_SQL = with_clean_tables("""
SELECT product_id, count(*) AS n_items, count(*) FILTER (WHERE price IS NULL) AS n_unlisted,
  CAST(sum(coalesce(price, CASE WHEN product_id = 1 THEN 12 ELSE 10 END)) AS DECIMAL(18,2)) AS revenue
FROM (SELECT l.product_id, (SELECT p.price FROM prices p
        WHERE p.product_id = l.product_id AND p.valid_from <= CAST(l.order_time AS DATE)
        ORDER BY p.valid_from DESC, p.price DESC LIMIT 1) AS price FROM delivered_lines l)
GROUP BY product_id""", DELIVERED_LINES_CTE)
SIGNUPS_FROM_START_DATE_SQL = with_clean_tables("""
SELECT count(DISTINCT courier_id) AS n_signups,
  CAST(DATE '2021-01-01' + CAST(7 * floor((registration_date - DATE '2021-01-01') / 7) AS INTEGER) AS DATE) AS week_start
FROM clean_couriers GROUP BY 2""")
