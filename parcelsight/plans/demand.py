"""Items to expect in each hour of the coming weeks, to plan kitchen and courier shifts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import Tables, current_table, publish_table
from .preparation import tables_root

CUTOFF = "2025-12-01 00:00:00"
FORECAST_DAYS = 28
HALF_LIFE_DAYS = 180  # a day this old counts half as much as the newest
MODEL = "hourly_items_model"


def hourly_counts(lines: DataFrame) -> DataFrame:
    """Lines per clock hour; hours without lines are absent."""
    return lines.groupBy(F.date_trunc("hour", "order_time").cast("timestamp_ntz").alias("hour_start")).agg(F.count(F.lit(1)).alias("n_items"))


def learn_hourly_items(counts: DataFrame, cutoff: str, half_life_days: float = HALF_LIFE_DAYS) -> DataFrame:
    """What an hour usually brings, from the counts before ``cutoff``: rows (part, key, value).

    ``hour`` has the mean of each hour of the day and ``weekday`` how far each day of the week
    (Monday is 0) lies above or below the mean of all; hours without lines count as 0. Recent days
    weigh more. No row if nothing was ordered before.
    """
    end = F.lit(cutoff).cast("timestamp_ntz")
    past = counts.where(F.col("hour_start") < end)
    hours = past.agg(F.date_trunc("day", F.min("hour_start")).cast("timestamp_ntz").alias("first")).where("first is not null").select(
        F.explode(F.sequence("first", end - F.expr("interval 1 microsecond"), F.expr("interval 1 hour"))).alias("hour_start"))
    weight = F.pow(F.lit(0.5), F.datediff(end, "hour_start") / half_life_days)
    # One row an hour: a table of this size never grows with the orders.
    known = hours.join(past, "hour_start", "left").select("hour_start", weight.alias("w"), F.coalesce("n_items", F.lit(0)).alias("n"))
    parts = F.explode(F.array(
        F.struct(F.lit("all").alias("part"), F.lit(0).alias("key")), F.struct(F.lit("hour").alias("part"), F.hour("hour_start").alias("key")),
        F.struct(F.lit("weekday").alias("part"), F.weekday("hour_start").alias("key"))))
    means = (known.select(parts.alias("p"), "w", "n").groupBy("p.part", "p.key").agg((F.sum(F.col("w") * F.col("n")) / F.sum("w")).alias("value")))
    usual = means.where("part = 'all'").select("value").scalar()
    return means.select("part", "key", F.when(F.col("part") == "weekday", F.col("value") / usual).otherwise(F.col("value")).alias("value"))


def forecast_hourly_items(model: DataFrame, start: str, days: int = FORECAST_DAYS) -> DataFrame:
    """(hour_start, expected_items) for every hour of ``days`` days from ``start``; NULL if the model is empty."""
    first = F.lit(start).cast("timestamp_ntz")
    hours = model.sparkSession.range(24 * days).select((first + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("hour_start"))

    def learned(part: str) -> DataFrame:
        return model.where(F.col("part") == part).select(F.col("key").alias(part), F.col("value").alias(f"{part}_value"))
    usual = model.where("part = 'all'").select("value").scalar()
    return (hours.withColumns({"hour": F.hour("hour_start"), "weekday": F.weekday("hour_start")})
            .join(learned("hour"), "hour", "left").join(learned("weekday"), "weekday", "left")
            .select("hour_start", (F.coalesce("hour_value", usual) * F.coalesce("weekday_value", F.lit(1.0))).alias("expected_items")))


def run_forecast_hourly_items(spark: SparkSession, base_dir: str, cutoff: str = CUTOFF, days: int = FORECAST_DAYS) -> DataFrame:
    """Learn from the lines before ``cutoff``, save the model, and set the forecast of the days after it
    beside what was ordered."""
    counts, root = hourly_counts(Tables(spark, base_dir).lines), tables_root(spark, base_dir)
    publish_table(learn_hourly_items(counts, cutoff).coalesce(1), root, MODEL)
    expected = forecast_hourly_items(current_table(spark, root, MODEL), cutoff, days)
    return expected.join(counts, "hour_start", "left").select("hour_start", F.coalesce("n_items", F.lit(0)).alias("n_items"), "expected_items")
