"""Courier and delivery metrics: sign-ups, pickup lag, distance, speed, success, pay, ratings.

Means and speeds that must be exact are computed with integer arithmetic
(``round_ratio``) over exact sums, never as float means.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import expressions as X
from ..operators.cleaning import with_clean_tables
from ..sources.tables import Tables
from .common import delivered, delivered_lines
from .orders import DELIVERED_LINES_CTE

RATE_PER_KM = Decimal("0.30")
UNITS = 10 ** X.DISTANCE_SCALE


def weekly_signups(couriers: DataFrame) -> DataFrame:
    """Distinct couriers per week label (Monday of the ISO week + 4 days)."""
    return (couriers.groupBy(X.week_label("registration_date").alias("week_start"))
            .agg(F.count_distinct("courier_id").alias("n_signups"))
            .select("n_signups", "week_start").orderBy(F.col("week_start").asc_nulls_last()))


def pickup_time_by_courier(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Mean minute field of (pickup - order time) over delivered lines, per courier."""
    minutes = delivered_lines(lines, deliveries, "courier_id", "pickup_time").select(
        "courier_id", X.minute_field("order_time", "pickup_time").alias("m"))
    agg = minutes.groupBy("courier_id").agg(F.sum("m").alias("s"), F.count("m").alias("n"))
    return agg.select("courier_id", X.round_ratio("s", "n", 1).alias("avg_minutes"))


def prep_time_by_order_size(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per delivered order: items and the largest minute field; then the mean per size."""
    j = delivered_lines(lines, deliveries, "pickup_time")
    per_order = j.groupBy("order_id").agg(
        F.count("product_id").alias("n_items"),
        F.max(X.minute_field("order_time", "pickup_time")).alias("m"))
    agg = per_order.groupBy("n_items").agg(F.sum("m").alias("s"), F.count("m").alias("n"))
    return agg.select("n_items", X.round_ratio("s", "n", 1).alias("avg_minutes")).orderBy("n_items")


def distance_by_customer(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Line-weighted mean distance per customer, exact, one decimal."""
    agg = delivered_lines(lines, deliveries, "distance").groupBy("customer_id").agg(
        F.sum(X.distance_units("distance")).alias("s"), F.count("distance").alias("n"))
    return agg.select("customer_id", X.round_ratio("s", F.col("n") * F.lit(UNITS), 1).alias("avg_km"))


def distance_by_customer_per_order(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Order-weighted mean distance per customer (each delivered order once)."""
    orders = lines.select("order_id", "customer_id").distinct()
    j = delivered_lines(orders, deliveries, "distance")
    agg = j.groupBy("customer_id").agg(
        F.sum(X.distance_units("distance")).alias("s"),
        F.count("distance").alias("n"),
        F.count(F.lit(1)).alias("n_orders"))
    return agg.select("customer_id", X.round_ratio("s", F.col("n") * F.lit(UNITS), 1).alias("avg_km"), "n_orders")


def duration_range(deliveries: DataFrame) -> DataFrame:
    """Longest minus shortest delivered duration, in minutes."""
    return delivered(deliveries).agg((F.max("duration") - F.min("duration")).alias("range_minutes"))


def delivery_speed(deliveries: DataFrame) -> DataFrame:
    """km/h of each delivered order: distance / duration * 60, exact, one decimal."""
    num = X.distance_units("distance") * F.lit(60)
    den = F.col("duration").cast("long") * F.lit(UNITS)
    return delivered(deliveries).select("courier_id", "order_id", X.round_ratio(num, den, 1).alias("speed_kmh"))


def courier_success_rate(deliveries: DataFrame) -> DataFrame:
    """Delivered share of each courier's deliveries as text such as '75%'."""
    agg = deliveries.groupBy("courier_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.sum(F.when(F.col("cancellation").isNull(), 1).otherwise(0)).alias("success"))
    rate = (F.col("success").cast("double") / F.col("total").cast("double")) * F.lit(100.0)
    return agg.select("courier_id", F.concat(X.number_to_text(rate), F.lit("%")).alias("success_rate"))


def delivery_summary(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per delivered (customer, order, order time) with times, speed and items."""
    j = delivered_lines(lines, deliveries, "courier_id", "pickup_time", "duration", "distance")
    g = j.groupBy("customer_id", "order_id", "order_time", "courier_id", "pickup_time", "duration", "distance").agg(
        F.count(F.lit(1)).alias("n_items"))
    speed = X.round_ratio(X.distance_units("distance"), F.col("duration").cast("long") * F.lit(UNITS), 2) * F.lit(60)
    return (g.select(
        "customer_id", "order_id", "courier_id", "order_time", "pickup_time",
        X.minute_field("order_time", "pickup_time").cast("decimal(18,1)").alias("pickup_minutes"),
        "duration", speed.cast("decimal(18,2)").alias("speed_kmh"), "n_items"))


def cancellation_reasons(deliveries: DataFrame) -> DataFrame:
    """Cancelled orders per reason, and how many had been picked up."""
    return (deliveries.filter(F.col("cancellation").isNotNull()).groupBy("cancellation").agg(
        F.count(F.lit(1)).alias("n_orders"), F.count("pickup_time").alias("n_after_pickup"))
        .orderBy(F.col("n_orders").desc(), "cancellation"))


def courier_rating_summary(deliveries: DataFrame, ratings: DataFrame) -> DataFrame:
    """Delivered, rated orders and mean valid rating per courier.

    Ratings are summed per order first; both sides are then one row per order
    and the join is on the order key alone.
    """
    per_order = ratings.groupBy("order_id").agg(F.sum("rating").alias("r_sum"), F.count("rating").alias("r_n"))
    j = delivered(deliveries).select("order_id", "courier_id").join(per_order, "order_id", "left")
    agg = j.groupBy("courier_id").agg(
        F.count(F.lit(1)).alias("n_delivered"),
        F.count("r_n").alias("n_rated"),
        F.sum("r_sum").alias("s"), F.sum("r_n").alias("n"))
    return agg.select("courier_id", "n_delivered", "n_rated",
                      (F.col("s").cast("double") / F.col("n").cast("double")).alias("avg_rating"))


def pickup_elapsed_by_courier(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """True mean minutes from order to pickup per courier, each (order, order time) once."""
    pairs = lines.select("order_id", "order_time").distinct()
    j = delivered_lines(pairs, deliveries, "courier_id", "pickup_time").filter(F.col("pickup_time").isNotNull())
    agg = j.groupBy("courier_id").agg(
        F.sum(X.seconds_between("order_time", "pickup_time")).alias("s"),
        F.count(F.lit(1)).alias("n_orders"))
    return agg.select("courier_id", X.round_ratio("s", F.col("n_orders") * F.lit(60), 1).alias("avg_minutes"),
                      "n_orders")


def courier_weekly_scorecard(lines: DataFrame, deliveries: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per courier and ISO week: delivered and cancelled orders, true mean minutes
    from order to pickup (one decimal) and mean valid rating of delivered orders.

    An order's week is the Monday of the ISO week of its earliest order time, and
    its pickup minutes run from that time; a delivery record without lines has no
    order time and is left out. Lines and ratings are first reduced to one row per
    order, so the joins meet on the order key alone and a busy courier is summed
    map-side.
    """
    placed = lines.groupBy("order_id").agg(F.min("order_time").alias("order_time"))
    rated = ratings.groupBy("order_id").agg(F.sum("rating").alias("r_sum"), F.count("rating").alias("r_n"))
    j = (deliveries.select("order_id", "courier_id", "pickup_time", "cancellation")
         .join(placed, "order_id").join(rated, "order_id", "left"))
    ok = F.col("cancellation").isNull()
    secs = F.when(ok & F.col("pickup_time").isNotNull(), X.seconds_between("order_time", "pickup_time"))
    week = F.date_trunc("week", F.col("order_time")).cast("date").alias("week_start")
    agg = j.groupBy("courier_id", week).agg(
        F.sum(F.when(ok, 1).otherwise(0)).cast("long").alias("n_delivered"),
        F.sum(F.when(ok, 0).otherwise(1)).cast("long").alias("n_cancelled"),
        F.sum(secs).alias("s"), F.count(secs).alias("n_s"),
        F.sum(F.when(ok, F.col("r_sum"))).alias("r_sum"), F.sum(F.when(ok, F.col("r_n"))).alias("r_n"))
    return agg.select(
        "courier_id", "week_start", "n_delivered", "n_cancelled",
        X.round_ratio("s", F.col("n_s") * F.lit(60), 1).alias("avg_pickup_minutes"),
        (F.col("r_sum").cast("double") / F.col("r_n").cast("double")).alias("avg_rating"))


def courier_pay_by_courier(deliveries: DataFrame, rate_per_km: Decimal = RATE_PER_KM) -> DataFrame:
    """Delivered orders, kilometres and pay (rate x exact km sum, two decimals) per courier."""
    agg = delivered(deliveries).groupBy("courier_id").agg(
        F.count(F.lit(1)).alias("n_delivered"),
        F.coalesce(F.sum(X.distance_decimal("distance")), F.lit(0).cast("decimal(28,6)")).alias("km"))
    return agg.select("courier_id", "n_delivered", F.col("km").cast("double").alias("total_km"),
                      X.round_decimal(F.col("km") * F.lit(rate_per_km), 2).alias("pay"))


def approx_duration_quantiles(deliveries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 delivered duration per courier (each a real duration)."""
    d = delivered(deliveries).filter(F.col("duration").isNotNull())
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    agg = d.groupBy("courier_id").agg(F.count(F.lit(1)).alias("n_delivered"), q.alias("q"))
    return agg.select("courier_id", "n_delivered", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def hourly_delivery_performance(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per hour of order time: delivered orders, mean pickup lag (minutes) and mean duration."""
    pairs = lines.select("order_id", "order_time").distinct()
    j = delivered_lines(pairs, deliveries, "pickup_time", "duration")
    secs = X.seconds_between("order_time", "pickup_time")
    agg = j.groupBy(F.hour("order_time").alias("order_hour")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum(secs).alias("s"), F.count(secs).alias("n_s"),
        F.sum("duration").alias("d"), F.count("duration").alias("n_d"))
    return agg.select(
        "order_hour", "n_orders",
        (F.col("s").cast("double") / (F.col("n_s") * F.lit(60)).cast("double")).alias("avg_pickup_minutes"),
        (F.col("d").cast("double") / F.col("n_d").cast("double")).alias("avg_duration")).orderBy("order_hour")


def courier_daily_activity(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per courier and order date: assigned, delivered and cancelled orders and km driven."""
    dated = lines.select("order_id", F.to_date("order_time").alias("activity_date")).distinct()
    j = dated.join(deliveries.select("order_id", "courier_id", "cancellation", "distance"), "order_id")
    ok = F.col("cancellation").isNull()
    agg = j.groupBy("courier_id", "activity_date").agg(
        F.count(F.lit(1)).alias("n_assigned"),
        F.sum(F.when(ok, 1).otherwise(0)).cast("long").alias("n_delivered"),
        F.sum(F.when(ok, 0).otherwise(1)).cast("long").alias("n_cancelled"),
        F.coalesce(F.sum(F.when(ok, X.distance_decimal("distance"))), F.lit(0).cast("decimal(28,6)")).alias("km"))
    return agg.withColumn("km", F.col("km").cast("double"))


# Jobs over a folder of raw tables.

def run_weekly_signups(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_signups(Tables(spark, base_dir).couriers)


def run_pickup_time_by_courier(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pickup_time_by_courier(t.lines, t.deliveries)


def run_prep_time_by_order_size(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return prep_time_by_order_size(t.lines, t.deliveries)


def run_distance_by_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return distance_by_customer(t.lines, t.deliveries)


def run_distance_by_customer_per_order(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return distance_by_customer_per_order(t.lines, t.deliveries)


def run_duration_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return duration_range(Tables(spark, base_dir).deliveries)


def run_delivery_speed(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery_speed(Tables(spark, base_dir).deliveries)


def run_courier_success_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return courier_success_rate(Tables(spark, base_dir).deliveries)


def run_delivery_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return delivery_summary(t.lines, t.deliveries)


def run_cancellation_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    return cancellation_reasons(Tables(spark, base_dir).deliveries)


def run_courier_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return courier_rating_summary(t.deliveries, t.ratings)


def run_pickup_elapsed_by_courier(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pickup_elapsed_by_courier(t.lines, t.deliveries)


def run_courier_weekly_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return courier_weekly_scorecard(t.lines, t.deliveries, t.ratings)


def run_courier_pay_by_courier(spark: SparkSession, base_dir: str) -> DataFrame:
    return courier_pay_by_courier(Tables(spark, base_dir).deliveries)


def run_approx_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_duration_quantiles(Tables(spark, base_dir).deliveries)


def run_hourly_delivery_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return hourly_delivery_performance(t.lines, t.deliveries)


def run_courier_daily_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return courier_daily_activity(t.lines, t.deliveries)


# Reference SQL (DuckDB). Exact rounding is stated with integer arithmetic:
# round_half_away(n / d, s) = sign(n) * ((|n| * 2 * 10^s + d) // (2 * d)) / 10^s.

def _round_ratio_sql(num: str, den: str, scale: int) -> str:
    p = 10 ** scale
    return (f"CAST(CASE WHEN ({den}) > 0 THEN sign({num}) * ((abs({num}) * {2 * p} + ({den})) // (2 * ({den}))) "
            f"END AS DECIMAL(38,0)) / {p}")


_UNITS_SQL = f"CAST(round(distance * {UNITS}) AS HUGEINT)"
_MINUTE_SQL = ("(sign(epoch(pickup_time) - epoch(order_time)) * "
               "((abs(epoch(pickup_time) - epoch(order_time))::BIGINT // 60) % 60))")

WEEKLY_SIGNUPS_SQL = with_clean_tables("""
SELECT count(DISTINCT courier_id) AS n_signups,
  CAST(date_trunc('week', registration_date) + INTERVAL 4 DAY AS DATE) AS week_start
FROM clean_couriers GROUP BY 2""")
PICKUP_TIME_BY_COURIER_SQL = with_clean_tables(f"""
SELECT courier_id, CAST({_round_ratio_sql('sum(m)', 'count(m)', 1)} AS DECIMAL(18,1)) AS avg_minutes
FROM (SELECT courier_id, {_MINUTE_SQL} AS m FROM delivered_lines) GROUP BY courier_id""", DELIVERED_LINES_CTE)
PREP_TIME_BY_ORDER_SIZE_SQL = with_clean_tables(f"""
SELECT n_items, CAST({_round_ratio_sql('sum(m)', 'count(m)', 1)} AS DECIMAL(18,1)) AS avg_minutes
FROM (SELECT order_id, count(product_id) AS n_items, max({_MINUTE_SQL}) AS m FROM delivered_lines GROUP BY order_id)
GROUP BY n_items""", DELIVERED_LINES_CTE)
DISTANCE_BY_CUSTOMER_SQL = with_clean_tables(f"""
SELECT customer_id, CAST({_round_ratio_sql('sum(u)', f'count(u) * {UNITS}', 1)} AS DECIMAL(18,1)) AS avg_km
FROM (SELECT customer_id, {_UNITS_SQL} AS u FROM delivered_lines) GROUP BY customer_id""", DELIVERED_LINES_CTE)
DISTANCE_BY_CUSTOMER_PER_ORDER_SQL = with_clean_tables(f"""
SELECT customer_id, CAST({_round_ratio_sql('sum(u)', f'count(u) * {UNITS}', 1)} AS DECIMAL(18,1)) AS avg_km,
  count(*) AS n_orders
FROM (SELECT DISTINCT customer_id, order_id, {_UNITS_SQL} AS u FROM delivered_lines) GROUP BY customer_id""",
                                               DELIVERED_LINES_CTE)
DURATION_RANGE_SQL = with_clean_tables("""
SELECT max(duration) - min(duration) AS range_minutes FROM deliveries WHERE cancellation IS NULL""")
DELIVERY_SPEED_SQL = with_clean_tables(f"""
SELECT courier_id, order_id,
  CAST({_round_ratio_sql(_UNITS_SQL + ' * 60', f'duration * {UNITS}', 1)} AS DECIMAL(18,1)) AS speed_kmh
FROM deliveries WHERE cancellation IS NULL""")
COURIER_SUCCESS_RATE_SQL = with_clean_tables("""
SELECT courier_id, regexp_replace(CAST(success / total * 100 AS VARCHAR), '\\.0$', '') || '%' AS success_rate
FROM (SELECT courier_id, count(*) AS total, sum(CASE WHEN cancellation IS NULL THEN 1 ELSE 0 END) AS success
      FROM deliveries GROUP BY courier_id)""")
DELIVERY_SUMMARY_SQL = with_clean_tables(f"""
SELECT customer_id, order_id, courier_id, order_time, pickup_time,
  CAST({_MINUTE_SQL} AS DECIMAL(18,1)) AS pickup_minutes, duration,
  CAST(CAST({_round_ratio_sql(_UNITS_SQL, f'duration * {UNITS}', 2)} AS DECIMAL(18,2)) * 60 AS DECIMAL(18,2)) AS speed_kmh,
  n_items
FROM (SELECT customer_id, order_id, order_time, courier_id, pickup_time, duration, distance, count(*) AS n_items
      FROM delivered_lines GROUP BY ALL)""", DELIVERED_LINES_CTE)
CANCELLATION_REASONS_SQL = with_clean_tables("""
SELECT cancellation, count(*) AS n_orders, count(pickup_time) AS n_after_pickup
FROM deliveries WHERE cancellation IS NOT NULL GROUP BY cancellation""")
COURIER_RATING_SUMMARY_SQL = with_clean_tables("""
SELECT d.courier_id, count(DISTINCT d.order_id) AS n_delivered,
  count(DISTINCT CASE WHEN r.rating IS NOT NULL THEN d.order_id END) AS n_rated,
  avg(r.rating) AS avg_rating
FROM deliveries d LEFT JOIN valid_ratings r ON r.order_id = d.order_id
WHERE d.cancellation IS NULL GROUP BY d.courier_id""")
PICKUP_ELAPSED_BY_COURIER_SQL = with_clean_tables(f"""
SELECT courier_id, CAST({_round_ratio_sql('sum(s)', 'count(*) * 60', 1)} AS DECIMAL(18,1)) AS avg_minutes,
  count(*) AS n_orders
FROM (SELECT DISTINCT order_id, order_time, courier_id,
        (epoch(pickup_time) - epoch(order_time))::BIGINT AS s
      FROM delivered_lines WHERE pickup_time IS NOT NULL) GROUP BY courier_id""", DELIVERED_LINES_CTE)
COURIER_WEEKLY_SCORECARD_SQL = with_clean_tables(f"""
SELECT courier_id, CAST(date_trunc('week', order_time) AS DATE) AS week_start,
  count(*) FILTER (WHERE cancellation IS NULL) AS n_delivered,
  count(*) FILTER (WHERE cancellation IS NOT NULL) AS n_cancelled,
  CAST({_round_ratio_sql('sum(s)', 'count(s) * 60', 1)} AS DECIMAL(18,1)) AS avg_pickup_minutes,
  CAST(sum(r_sum) FILTER (WHERE cancellation IS NULL) AS DOUBLE)
    / sum(r_n) FILTER (WHERE cancellation IS NULL) AS avg_rating
FROM (SELECT d.courier_id, d.cancellation, p.order_time, r.r_sum, r.r_n,
        CASE WHEN d.cancellation IS NULL AND d.pickup_time IS NOT NULL
             THEN (epoch(d.pickup_time) - epoch(p.order_time))::BIGINT END AS s
      FROM deliveries d
      JOIN (SELECT order_id, min(order_time) AS order_time FROM lines GROUP BY order_id) p ON p.order_id = d.order_id
      LEFT JOIN (SELECT order_id, sum(rating) AS r_sum, count(rating) AS r_n FROM valid_ratings GROUP BY order_id) r
        ON r.order_id = d.order_id)
GROUP BY 1, 2""")
COURIER_PAY_BY_COURIER_SQL = with_clean_tables("""
SELECT courier_id, count(*) AS n_delivered,
  CAST(coalesce(sum(CAST(distance AS DECIMAL(18,6))), 0) AS DOUBLE) AS total_km,
  CAST(round(coalesce(sum(CAST(distance AS DECIMAL(18,6))), 0) * 0.30, 2) AS DECIMAL(18,2)) AS pay
FROM deliveries WHERE cancellation IS NULL GROUP BY courier_id""")
HOURLY_DELIVERY_PERFORMANCE_SQL = with_clean_tables("""
SELECT hour(order_time)::INTEGER AS order_hour, count(*) AS n_orders,
  sum(epoch(pickup_time) - epoch(order_time)) / (count(pickup_time) * 60) AS avg_pickup_minutes,
  avg(duration) AS avg_duration
FROM (SELECT DISTINCT order_id, order_time, pickup_time, duration FROM delivered_lines) GROUP BY 1""",
                                                DELIVERED_LINES_CTE)
COURIER_DAILY_ACTIVITY_SQL = with_clean_tables("""
SELECT d.courier_id, o.activity_date, count(*) AS n_assigned,
  sum(CASE WHEN d.cancellation IS NULL THEN 1 ELSE 0 END)::BIGINT AS n_delivered,
  sum(CASE WHEN d.cancellation IS NULL THEN 0 ELSE 1 END)::BIGINT AS n_cancelled,
  CAST(coalesce(sum(CASE WHEN d.cancellation IS NULL THEN CAST(d.distance AS DECIMAL(18,6)) END), 0) AS DOUBLE) AS km
FROM (SELECT DISTINCT order_id, CAST(order_time AS DATE) AS activity_date FROM lines) o
JOIN deliveries d ON d.order_id = o.order_id GROUP BY 1, 2""")
