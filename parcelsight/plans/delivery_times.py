"""Time in deliveries: how many a courier carries at once, how fast, how long the next will take,
and which records reached the intake late."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import expressions as X
from ..operators.cleaning import with_clean_tables
from ..session import dataset_key, storage_root
from ..sources.tables import Tables, current_table, publish_table
from .common import delivered

CUTOFF = "2025-10-01 00:00:00"
EPOCH = "1970-01-01 00:00:00"
DAY = 86400  # seconds
MIN_CHANGE_SCORE = 12  # chance alone passes this about once in 2,000 tests
MIN_SIDE = 30  # deliveries before and after a change


def seconds(at: str) -> F.Column:
    return X.seconds_between(F.lit(EPOCH).cast("timestamp_ntz"), at)


def courier_peak_load(deliveries: DataFrame) -> DataFrame:
    """Per courier: trips, the most under way at one moment, and the first such moment.

    Starts and ends are summed within each courier's day first; a second step adds what
    the days before left open. So a busy courier is spread over as many tasks as days.
    """
    trips = delivered(deliveries).where("courier_id is not null and pickup_time is not null and duration > 0")
    moments = F.array(F.struct(F.col("pickup_time").alias("at"), F.lit(1).alias("change")),
                      F.struct(F.timestamp_add("MINUTE", "duration", "pickup_time").alias("at"), F.lit(-1).alias("change")))
    changes = (trips.select("courier_id", F.explode(moments).alias("m"))
               .groupBy("courier_id", F.to_date("m.at").alias("day"), F.col("m.at").alias("at"))
               .agg(F.sum("m.change").alias("change"), F.count_if(F.col("m.change") > 0).alias("starts")))
    in_day = Window.partitionBy("courier_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    earlier_first = (-seconds("at")).alias("earlier_first")
    days = (changes.withColumn("open", F.sum("change").over(in_day)).groupBy("courier_id", "day")
            .agg(F.sum("change").alias("change"), F.sum("starts").alias("starts"),
                 F.max(F.struct("open", earlier_first, "at")).alias("peak")))
    before = Window.partitionBy("courier_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(before), F.lit(0))
    best = (days.select("courier_id", "starts", (carried + F.col("peak.open")).alias("orders"), "peak.earlier_first", "peak.at")
            .groupBy("courier_id").agg(F.sum("starts").alias("n_trips"),
                                       F.max(F.struct("orders", "earlier_first", "at")).alias("peak")))
    return best.select("courier_id", "n_trips", F.col("peak.orders").alias("peak_orders"), F.col("peak.at").alias("peak_start"))


def courier_speed_trend(deliveries: DataFrame) -> DataFrame:
    """Per courier: mean speed, and how many km/h it gains a day by a least-squares line."""
    speed = F.col("distance") / F.col("duration") * 60
    days = seconds("pickup_time") / DAY
    timed = (delivered(deliveries)
             .where("courier_id is not null and pickup_time is not null and distance is not null and duration > 0")
             .select("courier_id", speed.alias("speed"), days.alias("days")))
    return timed.groupBy("courier_id").agg(
        F.count(F.lit(1)).alias("n_deliveries"), F.avg("speed").alias("avg_speed_kmh"),
        F.when(F.max("days") > F.min("days"), F.regr_slope("speed", "days")).alias("kmh_per_day"))


def order_times(lines: DataFrame) -> DataFrame:
    """When each order was placed: its earliest line."""
    return lines.groupBy("order_id").agg(F.min("order_time").alias("order_time"))


def learn_delivery_minutes(orders: DataFrame) -> DataFrame:
    """The median duration for each whole kilometre of distance, from orders with both.

    The row without a kilometre is for distances that are unknown or were never driven: it has
    the median of all durations and the median minutes a kilometre.
    """
    known = orders.where("duration is not null").select(
        F.ceil("distance").try_cast("int").alias("km"), F.col("duration").cast("double").alias("minutes"),
        F.when(F.col("distance") > 0, F.col("duration") / F.col("distance")).alias("per_km"))
    return (known.where("km is not null").withColumn("per_km", F.lit(None).cast("double"))
            .unionByName(known.withColumn("km", F.lit(None).cast("int")))
            .groupBy("km").agg(F.percentile_approx("minutes", 0.5).alias("minutes"),
                               F.percentile_approx("per_km", 0.5).alias("per_km")))


def predict_delivery_minutes(orders: DataFrame, model: DataFrame) -> DataFrame:
    """``orders`` with the minutes that a learned model expects, one at least; NULL if it learned nothing."""
    by_km = model.where("km is not null").select("km", "minutes")
    usual = model.where("km is null")
    reachable = F.when(F.col("distance") < 1000, F.col("distance"))  # km; no courier drives farther
    expected = F.coalesce("minutes", reachable * usual.select("per_km").scalar(), usual.select("minutes").scalar())
    return (orders.withColumn("km", F.ceil("distance").try_cast("int")).join(by_km, "km", "left")
            .select("order_id", "order_time", "duration",
                    F.when(expected.isNotNull(), F.greatest(expected, F.lit(1.0))).alias("predicted_minutes")))


def late_arrival_report(arrivals: DataFrame) -> DataFrame:
    """Per day of arrival and source: records, and those that came after records of later orders.

    A record is late if the latest order among all earlier arrivals of its source is later than
    its own. That latest order is found for each moment of arrival, within days first and then
    across them, so that no task sees all moments of a source.
    """
    day = F.to_date("received_at").alias("received_date")
    moments = arrivals.groupBy("source", day, "received_at").agg(F.max("order_time").alias("latest"))
    in_day = Window.partitionBy("source", "received_date").orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("source", "received_date").agg(F.max("latest").alias("latest"))
    before = Window.partitionBy("source").orderBy("received_date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("source", "received_date", F.max("latest").over(before).alias("days_before"))
    known = (moments.withColumn("same_day", F.max("latest").over(in_day)).join(days, ["source", "received_date"])
             .select("source", "received_at", F.greatest("same_day", "days_before").alias("latest_before")))
    late = F.col("order_time") < F.col("latest_before")
    return (arrivals.join(known, ["source", "received_at"]).groupBy(day, "source")
            .agg(F.count(F.lit(1)).alias("n_records"), F.count_if(late).alias("n_late"),
                 F.min(F.when(late, F.col("order_time"))).alias("oldest_order_time")))


def courier_success_change(lines: DataFrame, deliveries: DataFrame, min_score: float = MIN_CHANGE_SCORE,
                           min_side: int = MIN_SIDE) -> DataFrame:
    """The date that splits each courier's deliveries into the most different success rates.

    The score of a split is that of a two-sample test of proportions. Deliveries are counted per
    courier and date first, so a busy courier brings one row a date to the comparison.
    """
    known = deliveries.where("courier_id is not null").select("order_id", "courier_id", F.col("cancellation").isNull().cast("int").alias("ok"))
    days = (order_times(lines).join(known, "order_id").groupBy("courier_id", F.to_date("order_time").alias("change_date"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("ok").alias("ok")))
    courier = Window.partitionBy("courier_id")
    earlier = courier.orderBy("change_date").rowsBetween(Window.unboundedPreceding, -1)
    splits = days.select(
        "courier_id", "change_date", F.sum("n").over(earlier).alias("m"), F.sum("ok").over(earlier).alias("m_ok"),
        F.sum("n").over(courier).alias("total"), F.sum("ok").over(courier).alias("total_ok")).withColumn("n", F.expr("total - m"))
    splits = splits.where((F.col("m") >= min_side) & (F.col("n") >= min_side) & F.expr("total_ok > 0 and total_ok < total")).select(
        "courier_id", "change_date", F.expr("m_ok / m").alias("rate_before"), F.expr("(total_ok - m_ok) / n").alias("rate_after"),
        "m", "n", F.expr("total_ok / total").alias("p"))
    scored = splits.withColumn("score", F.expr("pow(rate_before - rate_after, 2) * m * n / ((m + n) * p * (1 - p))"))
    best = scored.withColumn("best", F.max("score").over(courier)).where(F.col("score") >= F.col("best") * (1 - 1e-9))
    rest = ["rate_before", "rate_after", "score"]
    return (best.groupBy("courier_id").agg(F.min_by(F.struct("change_date", *rest), "change_date").alias("at"))
            .select("courier_id", "at.*", (F.col("at.score") >= min_score).alias("changed")))


# Jobs over a folder of raw tables.

def run_courier_peak_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return courier_peak_load(Tables(spark, base_dir).deliveries)


def run_courier_speed_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return courier_speed_trend(Tables(spark, base_dir).deliveries)


def run_predict_delivery_minutes(spark: SparkSession, base_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Learn from the orders before ``cutoff``, save the model as a table, and predict the later orders."""
    t = Tables(spark, base_dir)
    orders = delivered(t.deliveries).join(order_times(t.lines), "order_id")
    start = F.lit(cutoff).cast("timestamp_ntz")
    root = os.path.join(storage_root(spark), "models", dataset_key(base_dir))
    publish_table(learn_delivery_minutes(orders.where(F.col("order_time") < start)), root, "delivery_minutes")
    model = current_table(spark, root, "delivery_minutes", "km int, minutes double, per_km double")
    return predict_delivery_minutes(orders.where(F.col("order_time") >= start), model)


def run_late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_arrival_report(Tables(spark, base_dir).raw("arrivals"))


def run_courier_success_change(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return courier_success_change(t.lines, t.deliveries)


# Reference SQL (DuckDB).

TRIPS_CTE = """
trips AS (
  SELECT row_number() OVER () AS trip, courier_id, pickup_time AS t0, pickup_time + duration * INTERVAL 1 MINUTE AS t1
  FROM deliveries WHERE cancellation IS NULL AND courier_id IS NOT NULL AND pickup_time IS NOT NULL AND duration > 0),
loads AS (
  SELECT a.courier_id, a.trip, a.t0, count(*) AS n
  FROM trips a JOIN trips b ON b.courier_id = a.courier_id AND b.t0 <= a.t0 AND b.t1 > a.t0 GROUP BY ALL)"""
COURIER_PEAK_LOAD_SQL = with_clean_tables("""
SELECT courier_id, count(*) AS n_trips, max(n) AS peak_orders, arg_max(t0, (n, -epoch(t0))) AS peak_start
FROM loads GROUP BY courier_id""", TRIPS_CTE)
COURIER_SPEED_TREND_SQL = with_clean_tables("""
SELECT courier_id, count(*) AS n_deliveries, avg(speed) AS avg_speed_kmh,
  CASE WHEN min(d) < max(d) THEN regr_slope(speed, d) END AS kmh_per_day
FROM (SELECT courier_id, distance / duration * 60 AS speed, epoch(pickup_time) / 86400 - 19000 AS d FROM deliveries
      WHERE cancellation IS NULL AND courier_id IS NOT NULL AND pickup_time IS NOT NULL AND distance IS NOT NULL AND duration > 0)
GROUP BY courier_id""")
LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(received_at AS DATE) AS received_date, source, count(*) AS n_records,
  count(*) FILTER (WHERE order_time < latest) AS n_late, min(order_time) FILTER (WHERE order_time < latest) AS oldest_order_time
FROM (SELECT *, max(order_time) OVER (PARTITION BY source ORDER BY received_at
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS latest FROM arrivals)
GROUP BY 1, 2"""
COURIER_SUCCESS_CHANGE_SQL = with_clean_tables("""
SELECT courier_id, change_date, a AS rate_before, b AS rate_after, score, score >= 12 AS changed
FROM (
  SELECT *, row_number() OVER (PARTITION BY courier_id ORDER BY change_date) AS place
  FROM (
    SELECT *, max(score) OVER (PARTITION BY courier_id) AS best
    FROM (
      SELECT d.courier_id, s.day AS change_date, count(*) FILTER (WHERE d.day < s.day) AS m, count(*) FILTER (WHERE d.day >= s.day) AS n,
        avg(ok) FILTER (WHERE d.day < s.day) AS a, avg(ok) FILTER (WHERE d.day >= s.day) AS b, avg(ok) AS p,
        CASE WHEN p > 0 AND p < 1 THEN (a - b) ** 2 * m * n / ((m + n) * p * (1 - p)) END AS score
      FROM dated d JOIN (SELECT DISTINCT courier_id, day FROM dated) s ON s.courier_id = d.courier_id
      GROUP BY 1, 2)
    WHERE m >= 30 AND n >= 30 AND score IS NOT NULL)
  WHERE score >= best * (1 - 1e-9))
WHERE place = 1""", """
dated AS (
  SELECT courier_id, day, CASE WHEN cancellation IS NULL THEN 1 ELSE 0 END AS ok
  FROM deliveries JOIN (SELECT order_id, min(order_time)::DATE AS day FROM lines GROUP BY order_id) USING (order_id)
  WHERE courier_id IS NOT NULL)""")
