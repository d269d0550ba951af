"""Cleaning jobs: raw order lines, delivery records, recipes, ratings and couriers.

Every later analysis reads these outputs, never the raw tables. Both
de-duplications combine repeats map-side before anything is shuffled, so a hot
order or a large group of copied rows is collapsed in the tasks that read it and
never lands whole in one task. The cleaned deliveries come out hash-partitioned
on ``order_id``, which the lines-deliveries join reuses on that side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import expressions as X

# Accepted forms of the courier-typed measures (outer spaces allowed).
PICKUP_PATTERN = r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})\s*$"
DISTANCE_PATTERN = r"^\s*([0-9]+(?:\.[0-9]+)?|\.[0-9]+)\s*(?:km)?\s*$"
DURATION_PATTERN = r"^\s*([0-9]+)\s*(?:minutes|minute|mins)?\s*$"

LINE_COLUMNS = ["order_id", "customer_id", "product_id", "exclusions", "extras", "order_time"]
DELIVERY_COLUMNS = ["order_id", "courier_id", "pickup_time", "distance", "duration", "cancellation"]


def nullify_lines(raw_lines: DataFrame) -> DataFrame:
    """Raw lines with the sentinel spellings of both modifier lists turned into NULL."""
    return raw_lines.select(
        "order_id", "customer_id", "product_id",
        X.nullify_sentinels("exclusions").alias("exclusions"),
        X.nullify_sentinels("extras").alias("extras"),
        "order_time",
    )


def clean_lines(raw_lines: DataFrame) -> DataFrame:
    """Null the sentinel spellings in both modifier lists, then keep each distinct row once.

    Two identical items of one order also merge. Repeats are combined map-side
    and the remaining rows are spread on all six columns, so the rows of one busy
    order are not funnelled into a single task.
    """
    return nullify_lines(raw_lines).distinct()


def _parsed_measures(df: DataFrame) -> DataFrame:
    """Typed pickup, distance and duration next to their sentinel-nulled text."""
    pickup_txt = X.nullify_sentinels("pickup_time")
    distance_txt = X.nullify_sentinels("distance")
    duration_txt = X.nullify_sentinels("duration")
    return df.select(
        "order_id", "courier_id",
        pickup_txt.alias("_pickup_txt"), distance_txt.alias("_distance_txt"), duration_txt.alias("_duration_txt"),
        F.regexp_extract(pickup_txt, PICKUP_PATTERN, 1).try_cast("timestamp_ntz").alias("pickup_time"),
        F.regexp_extract(distance_txt, DISTANCE_PATTERN, 1).try_cast("double").alias("distance"),
        F.regexp_extract(duration_txt, DURATION_PATTERN, 1).try_cast("int").alias("duration"),
        X.nullify_sentinels("cancellation").alias("cancellation"),
        "pickup_time_raw", "distance_raw", "duration_raw", "cancellation_raw",
    )


def _one_row_per_order(raw_deliveries: DataFrame) -> DataFrame:
    """One record per order. Repeated records of an order are copies of one
    another, so keeping any one of them equals a whole-row distinct. Grouping on
    ``order_id`` alone combines the copies map-side, shuffles at most one row per
    order and task, and leaves the result partitioned on ``order_id`` for the
    join with the lines."""
    return raw_deliveries.select(*DELIVERY_COLUMNS).dropDuplicates(["order_id"])


def typed_deliveries(raw_deliveries: DataFrame, dedupe: bool = True) -> DataFrame:
    """Deliveries with typed measures plus a ``bad_fields`` array naming unparseable ones.

    Raw texts are kept in ``*_raw`` columns for the quarantine output.
    """
    base = _one_row_per_order(raw_deliveries) if dedupe else raw_deliveries
    base = base.select(
        "order_id", "courier_id", "pickup_time", "distance", "duration", "cancellation",
        F.col("pickup_time").alias("pickup_time_raw"), F.col("distance").alias("distance_raw"),
        F.col("duration").alias("duration_raw"), F.col("cancellation").alias("cancellation_raw"),
    )
    parsed = _parsed_measures(base)
    bad = F.array_compact(F.array(
        F.when(F.col("_pickup_txt").isNotNull() & F.col("pickup_time").isNull(), F.lit("pickup_time")),
        F.when(F.col("_distance_txt").isNotNull() & F.col("distance").isNull(), F.lit("distance")),
        F.when(F.col("_duration_txt").isNotNull() & F.col("duration").isNull(), F.lit("duration")),
    ))
    return parsed.withColumn("bad_fields", bad).drop("_pickup_txt", "_distance_txt", "_duration_txt")


def clean_deliveries(raw_deliveries: DataFrame) -> DataFrame:
    """One typed delivery per order: pickup as a zoneless timestamp, distance in km
    (double), duration in minutes (int), cancellation NULL when delivered."""
    return typed_deliveries(raw_deliveries).select(*DELIVERY_COLUMNS)


def delivery_quarantine(raw_deliveries: DataFrame) -> DataFrame:
    """Delivery records holding a measure that fits no accepted form, raw text kept. Copies are
    dropped among these few records only, so the others are never shuffled."""
    bad = typed_deliveries(raw_deliveries, dedupe=False).filter(F.size("bad_fields") > 0)
    return bad.dropDuplicates(["order_id"]).select(
        "order_id", "courier_id",
        F.col("pickup_time_raw").alias("pickup_time"), F.col("distance_raw").alias("distance"),
        F.col("duration_raw").alias("duration"), F.col("cancellation_raw").alias("cancellation"),
        "bad_fields",
    )


def _recipe_elements(recipes: DataFrame) -> DataFrame:
    elements = recipes.select("product_id", F.explode(X.list_elements("ingredient_ids")).alias("element"),
                              "ingredient_ids")
    return elements.withColumn("ingredient_id", F.col("element").try_cast("int"))


def normalize_recipes(recipes: DataFrame) -> DataFrame:
    """One (product_id, ingredient_id) row per listed id; repeats and unknown ids kept."""
    return _recipe_elements(recipes).filter(F.col("ingredient_id").isNotNull()).select(
        "product_id", "ingredient_id")


def recipe_quarantine(recipes: DataFrame) -> DataFrame:
    """Recipe list elements that are not integers, with the list they came from."""
    return _recipe_elements(recipes).filter(F.col("ingredient_id").isNull()).select(
        "product_id", "ingredient_ids", "element")


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Distinct (order_id, rating) rows with a rating from 1 to 5."""
    return ratings.filter(F.col("rating").between(1, 5)).distinct()


def rating_quarantine(ratings: DataFrame) -> DataFrame:
    """Ratings that are NULL or outside 1 to 5."""
    return ratings.filter(F.col("rating").isNull() | ~F.col("rating").between(1, 5))


def clean_couriers(couriers: DataFrame) -> DataFrame:
    """The courier register with repeated rows kept once."""
    return couriers.distinct()


def lines_with_parsed_lists(lines: DataFrame) -> DataFrame:
    """Lines plus ``exclusion_ids`` and ``extra_ids`` parsed into ``array<int>``."""
    return lines.select(*LINE_COLUMNS,
                        X.parse_id_list("exclusions").alias("exclusion_ids"),
                        X.parse_id_list("extras").alias("extra_ids"))


# Reference SQL (DuckDB) for the cleaned tables, used by the tests as the
# definition of lines, deliveries, recipe items and valid ratings.
CLEAN_TABLES_SQL = r"""
lines AS (
  SELECT DISTINCT order_id, customer_id, product_id,
    CASE WHEN exclusions IN ('', 'null') THEN NULL ELSE exclusions END AS exclusions,
    CASE WHEN extras IN ('', 'null') THEN NULL ELSE extras END AS extras,
    order_time
  FROM raw_lines),
deliveries_text AS (
  SELECT DISTINCT order_id, courier_id,
    CASE WHEN pickup_time IN ('', 'null') THEN NULL ELSE pickup_time END AS p,
    CASE WHEN distance IN ('', 'null') THEN NULL ELSE distance END AS d,
    CASE WHEN duration IN ('', 'null') THEN NULL ELSE duration END AS u,
    CASE WHEN cancellation IN ('', 'null') THEN NULL ELSE cancellation END AS cancellation
  FROM raw_deliveries),
deliveries AS (
  SELECT order_id, courier_id,
    TRY_CAST(NULLIF(regexp_extract(p, '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})\s*$', 1), '') AS TIMESTAMP) AS pickup_time,
    TRY_CAST(NULLIF(regexp_extract(d, '^\s*([0-9]+(?:\.[0-9]+)?|\.[0-9]+)\s*(?:km)?\s*$', 1), '') AS DOUBLE) AS distance,
    TRY_CAST(NULLIF(regexp_extract(u, '^\s*([0-9]+)\s*(?:minutes|minute|mins)?\s*$', 1), '') AS INTEGER) AS duration,
    cancellation,
    p AS pickup_text, d AS distance_text, u AS duration_text
  FROM deliveries_text),
recipe_items AS (
  SELECT product_id, TRY_CAST(trim(e) AS INTEGER) AS ingredient_id
  FROM (SELECT product_id, unnest(string_split(ingredient_ids, ',')) AS e FROM recipes)
  WHERE trim(e) <> '' AND TRY_CAST(trim(e) AS INTEGER) IS NOT NULL),
valid_ratings AS (
  SELECT DISTINCT order_id, rating FROM ratings WHERE rating BETWEEN 1 AND 5),
clean_couriers AS (
  SELECT DISTINCT courier_id, registration_date FROM couriers)
"""


def with_clean_tables(select_sql: str, extra_ctes: str = "") -> str:
    """Prefix a DuckDB query with the cleaned-table CTEs."""
    ctes = CLEAN_TABLES_SQL.strip()
    if extra_ctes:
        ctes = ctes + ",\n" + extra_ctes.strip()
    return "WITH " + ctes + "\n" + select_sql.strip()


CLEAN_LINES_SQL = with_clean_tables("SELECT * FROM lines")
CLEAN_DELIVERIES_SQL = with_clean_tables(
    "SELECT order_id, courier_id, pickup_time, distance, duration, cancellation FROM deliveries")
NORMALIZE_RECIPES_SQL = with_clean_tables("SELECT product_id, ingredient_id FROM recipe_items")
LOAD_RATINGS_SQL = with_clean_tables("SELECT order_id, rating FROM valid_ratings")
CLEAN_COURIERS_SQL = with_clean_tables("SELECT courier_id, registration_date FROM clean_couriers")
LINES_WITH_PARSED_LISTS_SQL = with_clean_tables(r"""
SELECT *,
  CASE WHEN exclusions IS NULL THEN NULL ELSE list_filter(list_transform(string_split(exclusions, ','), lambda x: TRY_CAST(trim(x) AS INTEGER)), lambda x: x IS NOT NULL) END AS exclusion_ids,
  CASE WHEN extras IS NULL THEN NULL ELSE list_filter(list_transform(string_split(extras, ','), lambda x: TRY_CAST(trim(x) AS INTEGER)), lambda x: x IS NOT NULL) END AS extra_ids
FROM lines""")
