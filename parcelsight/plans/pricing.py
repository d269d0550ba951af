"""Revenue, courier pay and per-day and per-customer business summaries.

Prices are parameters: ``special_price`` for ``special_id`` and ``other_price``
for everything else, unknown and NULL products included. Line-level facts are
first summed per order, so joins with deliveries carry one row per order.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import expressions as X
from ..operators.cleaning import with_clean_tables
from ..sources.tables import Tables
from .common import delivered, delivered_lines, order_line_counts
from .ingredients import LINE_MODIFIERS_CTE
from .orders import DELIVERED_LINES_CTE

RATE_PER_KM = Decimal("0.30")


def _price(special_id, special_price, other_price):
    return X.line_price("product_id", special_id, special_price, other_price)


def revenue(lines: DataFrame, deliveries: DataFrame, special_id: int = X.PRICE_PRODUCT_ID,
            special_price: int = X.PRICE_PRODUCT, other_price: int = X.PRICE_OTHER) -> DataFrame:
    """Sum of fixed prices over delivered lines; NULL when nothing was delivered."""
    per_order = lines.groupBy("order_id").agg(F.sum(_price(special_id, special_price, other_price)).alias("p"))
    return delivered_lines(per_order, deliveries).agg(F.sum("p").cast("long").alias("revenue"))


def known_extras(ingredients: DataFrame) -> F.Column:
    """k, the number of distinct known ids in ``extras``. The register of ingredients is one value
    that every task gets, so each line is counted where it is and no row per id is made."""
    known = ingredients.agg(F.collect_set("ingredient_id")).scalar()
    return F.coalesce(F.size(F.array_intersect(X.parse_id_list("extras"), F.when(F.col("extras").isNotNull(), known))), F.lit(0))


def revenue_with_extras(lines: DataFrame, deliveries: DataFrame, ingredients: DataFrame,
                        max_charged: int = 2, special_id: int = X.PRICE_PRODUCT_ID,
                        special_price: int = X.PRICE_PRODUCT, other_price: int = X.PRICE_OTHER) -> DataFrame:
    """Price plus an extras charge of min(k, max_charged) per (order, product, extras) group.

    Lines of a product in an order merge when their extras text is equal, or when
    neither holds a known id; each group pays once. Groups are summed per order
    before they meet the deliveries.
    """
    k = lines.select("order_id", "product_id", "extras", known_extras(ingredients).alias("k"))
    groups = k.select("order_id", "product_id", F.when(F.col("k") >= 1, F.col("extras")).alias("g"), "k").distinct()
    return _charged(groups, deliveries, max_charged, special_id, special_price, other_price)


def revenue_per_line(lines: DataFrame, deliveries: DataFrame, ingredients: DataFrame,
                     max_charged: int = 2, special_id: int = X.PRICE_PRODUCT_ID,
                     special_price: int = X.PRICE_PRODUCT, other_price: int = X.PRICE_OTHER) -> DataFrame:
    """Every delivered line pays its price plus min(k, max_charged); lines never merge."""
    k = lines.select("order_id", "product_id", known_extras(ingredients).alias("k"))
    return _charged(k, deliveries, max_charged, special_id, special_price, other_price)


def _charged(k: DataFrame, deliveries: DataFrame, max_charged: int, special_id: int, special_price: int,
             other_price: int) -> DataFrame:
    per_order = k.groupBy("order_id").agg(F.sum(_price(special_id, special_price, other_price)).alias("p"),
                                          F.sum(F.least(F.col("k"), F.lit(max_charged))).alias("e"))
    return delivered_lines(per_order, deliveries).agg(
        F.sum("p").cast("long").alias("base_revenue"), F.sum("e").cast("long").alias("extras_revenue"),
    ).withColumn("revenue", F.col("base_revenue") + F.col("extras_revenue"))


def net_revenue(lines: DataFrame, deliveries: DataFrame, rate_per_km: Decimal = RATE_PER_KM) -> DataFrame:
    """Revenue minus courier pay; pay is rate x distance per delivered line, one decimal."""
    per_order = order_line_counts(lines)
    j = delivered_lines(per_order, deliveries, "distance")
    agg = j.agg(F.sum("price").cast("long").alias("revenue"),
                F.sum(X.distance_decimal("distance") * F.col("n_lines")).alias("km"))
    pay = X.round_decimal(F.col("km") * F.lit(rate_per_km), 1)
    return agg.select("revenue", pay.alias("courier_pay"),
                      (F.col("revenue") - pay).cast("decimal(18,1)").alias("net_revenue"))


def revenue_by_product(lines: DataFrame, deliveries: DataFrame, products: DataFrame) -> DataFrame:
    """Delivered lines and revenue per product id (NULL a row), with its name if known."""
    agg = delivered_lines(lines, deliveries).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.sum(X.line_price("product_id")).cast("long").alias("revenue"))
    return agg.join(products, "product_id", "left").select("product_id", "product_name", "n_items", "revenue")


def revenue_by_day(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered orders, lines and revenue per order date."""
    per_order = order_line_counts(lines, F.to_date("order_time").alias("order_date"))
    j = delivered_lines(per_order, deliveries)
    return (j.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("n_lines").cast("long").alias("n_items"),
        F.sum("price").cast("long").alias("revenue")))


def order_size_distribution(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered orders and their revenue per order size (lines in the order).

    Lines are summed per order before meeting the deliveries, so the join and the
    final grouping see one row per order.
    """
    per_order = order_line_counts(lines)
    j = delivered_lines(per_order, deliveries)
    return j.groupBy(F.col("n_lines").alias("n_items")).agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("price").cast("long").alias("revenue"))


def daily_order_kpis(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per order date: orders placed, delivered, cancelled, without delivery, and lines."""
    per_order = order_line_counts(lines, F.to_date("order_time").alias("order_date"))
    status = deliveries.select("order_id", F.lit(True).alias("has_delivery"), "cancellation")
    j = per_order.join(status, "order_id", "left")
    has = F.col("has_delivery").isNotNull()
    return (j.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum(F.when(has & F.col("cancellation").isNull(), 1).otherwise(0)).cast("long").alias("n_delivered"),
        F.sum(F.when(has & F.col("cancellation").isNotNull(), 1).otherwise(0)).cast("long").alias("n_cancelled"),
        F.sum(F.when(has, 0).otherwise(1)).cast("long").alias("n_no_delivery"),
        F.sum("n_lines").cast("long").alias("n_items")))


def customer_order_summary(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per customer: orders, lines, delivered orders, first and last order, delivered revenue.

    The per-customer step is a partial-then-final aggregation, so a house account
    holding a large share of all rows is combined map-side before the shuffle.
    """
    per_order = lines.groupBy("order_id", "customer_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(X.line_price("product_id")).alias("price"),
        F.min("order_time").alias("first_t"), F.max("order_time").alias("last_t"))
    ok = deliveries.filter(F.col("cancellation").isNull()).select("order_id", F.lit(True).alias("ok"))
    j = per_order.join(ok, "order_id", "left")
    is_ok = F.col("ok").isNotNull()
    return j.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("n_lines").cast("long").alias("n_items"),
        F.sum(F.when(is_ok, 1).otherwise(0)).cast("long").alias("n_delivered_orders"),
        F.min("first_t").alias("first_order_time"), F.max("last_t").alias("last_order_time"),
        F.coalesce(F.sum(F.when(is_ok, F.col("price"))), F.lit(0)).cast("long").alias("revenue"))


def customer_top_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each customer's most ordered known product (ties to the lowest id) and its share."""
    per_product = (lines.join(products.select("product_id"), "product_id", "left_semi")
                   .groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("n")))
    best = per_product.groupBy("customer_id").agg(
        F.max(F.struct(F.col("n"), (-F.col("product_id")).alias("neg_id"))).alias("best"),
        F.sum("n").alias("total"))
    picked = best.select("customer_id", (-F.col("best.neg_id")).alias("product_id"),
                         F.col("best.n").alias("n_items"), "total")
    return picked.join(products, "product_id").select(
        "customer_id", "product_id", "product_name", "n_items",
        (F.col("n_items").cast("double") / F.col("total").cast("double")).alias("share"))


def approx_customers_by_month(raw_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per calendar month (HyperLogLog++, ~1% error).

    Reads the raw lines: repeated rows cannot change a distinct count, so the
    cleaning shuffle is skipped.
    """
    month = F.trunc(F.to_date("order_time"), "month").alias("month")
    return raw_lines.groupBy(month).agg(F.approx_count_distinct("customer_id", rsd).alias("n_customers"))


# Jobs over a folder of raw tables.

def run_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue(t.lines, t.deliveries)


def run_revenue_with_extras(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue_with_extras(t.lines, t.deliveries, t.ingredients)


def run_revenue_per_line(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue_per_line(t.lines, t.deliveries, t.ingredients)


def run_net_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return net_revenue(t.lines, t.deliveries)


def run_revenue_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue_by_product(t.lines, t.deliveries, t.products)


def run_order_size_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return order_size_distribution(t.lines, t.deliveries)


def run_revenue_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue_by_day(t.lines, t.deliveries)


def run_daily_order_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return daily_order_kpis(t.lines, t.deliveries)


def run_customer_order_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return customer_order_summary(t.lines, t.deliveries)


def run_customer_top_product(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return customer_top_product(t.lines, t.products)


def run_approx_customers_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_customers_by_month(Tables(spark, base_dir).raw("raw_lines"))


# Reference SQL (DuckDB).

_PRICE_SQL = "CASE WHEN product_id = 1 THEN 12 ELSE 10 END"

REVENUE_SQL = with_clean_tables(f"SELECT sum({_PRICE_SQL})::BIGINT AS revenue FROM delivered_lines",
                                DELIVERED_LINES_CTE)
_K_CTE = LINE_MODIFIERS_CTE + "," + DELIVERED_LINES_CTE.strip() + """,
known_extra AS (SELECT DISTINCT m.line_id, m.ingredient_id FROM line_mods m
                JOIN ingredients i ON i.ingredient_id = m.ingredient_id WHERE m.kind = 'extra'),
line_k AS (SELECT l.line_id, l.order_id, l.product_id, l.extras,
             (SELECT count(*) FROM known_extra k WHERE k.line_id = l.line_id) AS k
           FROM lines_n l WHERE l.order_id IN (SELECT order_id FROM delivered_ids))
"""
REVENUE_WITH_EXTRAS_SQL = with_clean_tables(f"""
SELECT sum({_PRICE_SQL})::BIGINT AS base_revenue, sum(least(k, 2))::BIGINT AS extras_revenue,
  (sum({_PRICE_SQL}) + sum(least(k, 2)))::BIGINT AS revenue
FROM (SELECT DISTINCT order_id, product_id, CASE WHEN k >= 1 THEN extras END AS g, k FROM line_k)""", _K_CTE)
REVENUE_PER_LINE_SQL = with_clean_tables(f"""
SELECT sum({_PRICE_SQL})::BIGINT AS base_revenue, sum(least(k, 2))::BIGINT AS extras_revenue,
  (sum({_PRICE_SQL}) + sum(least(k, 2)))::BIGINT AS revenue FROM line_k""", _K_CTE)
NET_REVENUE_SQL = with_clean_tables(f"""
SELECT revenue, pay AS courier_pay, CAST(revenue - pay AS DECIMAL(18,1)) AS net_revenue
FROM (SELECT sum({_PRICE_SQL})::BIGINT AS revenue,
        CAST(round(sum(CAST(distance AS DECIMAL(18,6))) * 0.30, 1) AS DECIMAL(18,1)) AS pay
      FROM delivered_lines)""", DELIVERED_LINES_CTE)
REVENUE_BY_PRODUCT_SQL = with_clean_tables(f"""
SELECT l.product_id, p.product_name, count(*) AS n_items, sum({_PRICE_SQL.replace('product_id', 'l.product_id')})::BIGINT AS revenue
FROM delivered_lines l LEFT JOIN products p ON p.product_id = l.product_id
GROUP BY l.product_id, p.product_name""", DELIVERED_LINES_CTE)
REVENUE_BY_DAY_SQL = with_clean_tables(f"""
SELECT CAST(order_time AS DATE) AS order_date, count(DISTINCT order_id) AS n_orders, count(*) AS n_items,
  sum({_PRICE_SQL})::BIGINT AS revenue FROM delivered_lines GROUP BY 1""", DELIVERED_LINES_CTE)
ORDER_SIZE_DISTRIBUTION_SQL = with_clean_tables(f"""
SELECT n_items, count(*) AS n_orders, sum(price)::BIGINT AS revenue
FROM (SELECT order_id, count(*) AS n_items, sum({_PRICE_SQL}) AS price FROM delivered_lines GROUP BY order_id)
GROUP BY n_items""", DELIVERED_LINES_CTE)
DAILY_ORDER_KPIS_SQL = with_clean_tables("""
SELECT o.order_date, count(*) AS n_orders,
  count(*) FILTER (WHERE d.order_id IS NOT NULL AND d.cancellation IS NULL) AS n_delivered,
  count(*) FILTER (WHERE d.cancellation IS NOT NULL) AS n_cancelled,
  count(*) FILTER (WHERE d.order_id IS NULL) AS n_no_delivery,
  sum(o.n)::BIGINT AS n_items
FROM (SELECT CAST(order_time AS DATE) AS order_date, order_id, count(*) AS n FROM lines GROUP BY 1, 2) o
LEFT JOIN deliveries d ON d.order_id = o.order_id GROUP BY o.order_date""")
CUSTOMER_ORDER_SUMMARY_SQL = with_clean_tables(f"""
SELECT l.customer_id, count(DISTINCT l.order_id) AS n_orders, count(*) AS n_items,
  count(DISTINCT CASE WHEN d.order_id IS NOT NULL THEN l.order_id END) AS n_delivered_orders,
  min(l.order_time) AS first_order_time, max(l.order_time) AS last_order_time,
  coalesce(sum(CASE WHEN d.order_id IS NOT NULL THEN {_PRICE_SQL.replace('product_id', 'l.product_id')} END), 0)::BIGINT AS revenue
FROM lines l LEFT JOIN (SELECT order_id FROM deliveries WHERE cancellation IS NULL) d ON d.order_id = l.order_id
GROUP BY l.customer_id""")
CUSTOMER_TOP_PRODUCT_SQL = with_clean_tables("""
SELECT customer_id, product_id, product_name, n_items, n_items / total AS share
FROM (SELECT c.*, sum(n_items) OVER (PARTITION BY customer_id) AS total,
        row_number() OVER (PARTITION BY customer_id ORDER BY n_items DESC, product_id) AS rk
      FROM (SELECT l.customer_id, l.product_id, p.product_name, count(*) AS n_items
            FROM lines l JOIN products p ON p.product_id = l.product_id GROUP BY ALL) c)
WHERE rk = 1""")
