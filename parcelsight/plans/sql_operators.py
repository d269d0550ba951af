"""The SQL constructs the analyses are built from, each as a small job over the tables.

These jobs show one construct at a time on real data (a table write, a filter,
a join shape, an aggregate, a sort, a scalar function), so each can be run,
timed and checked on its own. They use the same cleaned inputs as the analyses.
"""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import expressions as X
from ..operators import cleaning
from ..operators.cleaning import with_clean_tables
from ..session import dataset_key, storage_root
from ..sources import schemas
from ..sources.tables import Tables, current_table, publish_table, read_written, write_table
from .common import delivered, delivered_lines
from .ingredients import LINE_MODIFIERS_CTE
from .orders import DELIVERED_LINES_CTE


def _root(spark: SparkSession, base_dir: str) -> str:
    return os.path.join(storage_root(spark), "sql_operators", dataset_key(base_dir))


def _typed(df: DataFrame, schema) -> DataFrame:
    """Coerce columns to a declared schema (quoted literals become the column type)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# Scans, sources and sinks.

def declare_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declare the ratings table empty with its schema, then insert the given ratings."""
    root = _root(spark, base_dir)
    publish_table(spark.createDataFrame([], schemas.RATINGS), root, "declared_ratings")
    declared = current_table(spark, root, "declared_ratings", schemas.RATINGS)
    loaded = declared.unionByName(_typed(Tables(spark, base_dir).raw("ratings"), schemas.RATINGS))
    publish_table(loaded, root, "declared_ratings")
    return current_table(spark, root, "declared_ratings", schemas.RATINGS)


def append_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the courier rows without a date, then those with one, to one table; both stay."""
    path = os.path.join(_root(spark, base_dir), "appended_couriers", os.urandom(6).hex())
    couriers = _typed(Tables(spark, base_dir).raw("couriers"), schemas.COURIERS)
    write_table(couriers.where("registration_date is null"), path, mode="append")
    write_table(couriers.where("registration_date is not null"), path, mode="append")
    return read_written(spark, path, schemas.COURIERS)


def replace_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the products table twice; the second load replaces the first for readers."""
    root = _root(spark, base_dir)
    products = Tables(spark, base_dir).raw("products")
    publish_table(products, root, "products")
    publish_table(products, root, "products")
    return current_table(spark, root, "products", schemas.PRODUCTS)


def scan_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row and column of the raw delivery records."""
    return Tables(spark, base_dir).raw("raw_deliveries")


def materialize_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store a query result as a new table, then read it. A second attempt to create the table fails."""
    path = os.path.join(_root(spark, base_dir), "materialized_lines", os.urandom(6).hex())
    lines = Tables(spark, base_dir).lines
    write_table(lines, path, mode="errorifexists")
    try:
        write_table(lines, path, mode="errorifexists")
    except AnalysisException as error:
        if error.getCondition() != "PATH_ALREADY_EXISTS":
            raise
    else:
        raise RuntimeError(f"{path} was created twice")
    return read_written(spark, path, schemas.LINES)


def materialize_if_absent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the cleaned deliveries only if that table does not exist yet."""
    path = os.path.join(_root(spark, base_dir), "deliveries_if_absent", os.urandom(6).hex())
    deliveries = Tables(spark, base_dir).deliveries
    write_table(deliveries, path, mode="ignore")
    write_table(deliveries, path, mode="ignore")
    return read_written(spark, path, schemas.DELIVERIES)


def retype_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strip unit characters from the measures, then change their types in one projection."""
    text = Tables(spark, base_dir).raw("raw_deliveries").select(
        "order_id",
        X.trim_characters(X.nullify_sentinels("distance"), "km ").alias("distance"),
        X.trim_characters(X.nullify_sentinels("duration"), "minutes ").alias("duration"),
        X.nullify_sentinels("pickup_time").alias("pickup_time")).distinct()
    return text.select("order_id", F.col("distance").try_cast("double").alias("distance"),
                       F.col("duration").try_cast("int").alias("duration"),
                       F.col("pickup_time").try_cast("timestamp_ntz").alias("pickup_time"))


# Projections, filters and predicates.

def project_alias(spark: SparkSession, base_dir: str) -> DataFrame:
    """Selected, computed and renamed columns of the lines."""
    lines = Tables(spark, base_dir).lines
    return lines.select(F.col("order_id").alias("order"), F.col("customer_id").alias("customer"),
                        X.line_price("product_id").alias("price"), F.to_date("order_time").alias("order_date"))


def distinct_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-row distinct raw lines, NULLs equal."""
    return Tables(spark, base_dir).raw("raw_lines").distinct()


def case_when(spark: SparkSession, base_dir: str) -> DataFrame:
    """A searched CASE per delivery: first true branch wins, NULL falls through."""
    d = Tables(spark, base_dir).deliveries
    band = (F.when(F.col("cancellation").isNotNull(), F.lit("cancelled"))
            .when(F.col("duration") >= 30, F.lit("slow"))
            .when(F.col("duration") >= 15, F.lit("normal"))
            .when(F.col("duration").isNotNull(), F.lit("fast"))
            .otherwise(F.lit("unknown")))
    return d.select("order_id", band.alias("band"))


def nullify_sentinels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines with empty and 'null' modifier texts turned into NULL, repeats kept."""
    return cleaning.nullify_lines(Tables(spark, base_dir).raw("raw_lines"))


def filter_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliveries whose cancellation IS NULL (the delivered ones)."""
    return delivered(Tables(spark, base_dir).deliveries)


def boolean_logic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines with both modifier lists, or with neither; three-valued logic applies."""
    lines = Tables(spark, base_dir).lines
    both = F.col("exclusions").isNotNull() & F.col("extras").isNotNull()
    neither = F.col("exclusions").isNull() & F.col("extras").isNull()
    return lines.filter(both | neither)


def compare_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long deliveries: distance > 10 km and duration >= 30 min."""
    d = Tables(spark, base_dir).deliveries
    return d.filter((F.col("distance") > 10) & (F.col("duration") >= 30))


def like_suffix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw delivery records whose distance text ends in 'km' (case-sensitive)."""
    return Tables(spark, base_dir).raw("raw_deliveries").filter(F.col("distance").like("%km"))


def cast_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pickup text parsed as a zoneless timestamp; outer spaces allowed, junk gives NULL."""
    raw = Tables(spark, base_dir).raw("raw_deliveries")
    return raw.select("order_id", "pickup_time",
                      F.trim(X.nullify_sentinels("pickup_time")).try_cast("timestamp_ntz").alias("pickup_ts"))


def round_decimal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean delivered distance per courier rounded half away from zero to one decimal."""
    d = delivered(Tables(spark, base_dir).deliveries)
    agg = d.groupBy("courier_id").agg(F.sum(X.distance_units("distance")).alias("s"), F.count("distance").alias("n"))
    return agg.select("courier_id", X.round_ratio("s", F.col("n") * F.lit(10 ** X.DISTANCE_SCALE), 1).alias("avg_km"))


# Joins.

def join_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines joined to their delivery on the order id (fact to fact)."""
    t = Tables(spark, base_dir)
    return t.lines.join(t.deliveries, "order_id", "inner").select(
        "order_id", "customer_id", "product_id", "courier_id", "cancellation")


def join_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines with their product name; unknown products drop out."""
    t = Tables(spark, base_dir)
    return t.lines.join(t.products, "product_id").select("order_id", "product_id", "product_name")


def join_multiway(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recipe items with product and ingredient names (three tables)."""
    t = Tables(spark, base_dir)
    return (t.recipe_items.join(t.products, "product_id").join(t.ingredients, "ingredient_id")
            .select("product_name", "ingredient_name"))


def join_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line expanded into one row per known standard ingredient of its product."""
    t = Tables(spark, base_dir)
    bridge = t.recipe_items.join(t.ingredients, "ingredient_id")
    return t.lines.join(bridge, "product_id").select(
        "order_id", "product_id", "ingredient_id", "ingredient_name")


def join_left_composite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines left-joined on (order, product, extras text) to the names of their extras."""
    t = Tables(spark, base_dir)
    ids = t.lines.select("order_id", "product_id", "extras",
                         F.explode(X.parse_id_list("extras")).alias("ingredient_id"))
    names = (ids.join(t.ingredients, "ingredient_id").groupBy("order_id", "product_id", "extras")
             .agg(F.array_join(F.array_sort(F.collect_set("ingredient_name")), ",").alias("extra_names")))
    return t.lines.join(names, ["order_id", "product_id", "extras"], "left").select(
        "order_id", "product_id", "extras", "extra_names")


def join_anti(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard recipe rows of each (order, product) that no line of it excluded."""
    t = Tables(spark, base_dir)
    recipe = t.lines.select("order_id", "product_id").join(t.recipe_items, "product_id")
    excluded = (t.lines.select("order_id", "product_id", F.explode(X.parse_id_list("exclusions")).alias("ingredient_id"))
                .distinct())
    return recipe.join(excluded, ["order_id", "product_id", "ingredient_id"], "left_anti")


def join_aggregated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extras counted per id first, names looked up afterwards."""
    t = Tables(spark, base_dir)
    counts = (t.lines.select(F.explode(X.parse_id_list("extras")).alias("ingredient_id"))
              .groupBy("ingredient_id").agg(F.count(F.lit(1)).alias("n_items")))
    return counts.join(t.ingredients, "ingredient_id")


# Aggregations.

def count_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-NULL product ids among the lines."""
    return Tables(spark, base_dir).lines.agg(F.count("product_id").alias("n"))


def count_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct orders per customer."""
    return Tables(spark, base_dir).lines.groupBy("customer_id").agg(F.count_distinct("order_id").alias("n_orders"))


def group_by_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per (customer, product); NULL is a group."""
    return Tables(spark, base_dir).lines.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("n"))


def group_by_expression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per order date (a computed key)."""
    return (Tables(spark, base_dir).lines.groupBy(F.to_date("order_time").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("n")))


def conditional_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per courier: delivered and cancelled counts by sum(CASE ...)."""
    d = Tables(spark, base_dir).deliveries
    return d.groupBy("courier_id").agg(
        F.sum(F.when(F.col("cancellation").isNull(), 1).otherwise(0)).cast("long").alias("n_delivered"),
        F.sum(F.when(F.col("cancellation").isNull(), 0).otherwise(1)).cast("long").alias("n_cancelled"))


def sum_expression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact sum of 0.30 x distance over delivered orders."""
    d = delivered(Tables(spark, base_dir).deliveries)
    return d.agg(F.sum(X.distance_decimal("distance") * F.lit(Decimal("0.30"))).cast("decimal(28,6)").alias("pay"))


def average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean delivered duration per courier (NULLs skipped)."""
    d = delivered(Tables(spark, base_dir).deliveries)
    return d.groupBy("courier_id").agg(F.avg("duration").alias("avg_duration"))


def min_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shortest and longest delivered duration per courier."""
    d = delivered(Tables(spark, base_dir).deliveries)
    return d.groupBy("courier_id").agg(F.min("duration").alias("min_duration"), F.max("duration").alias("max_duration"))


def having_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with at least 5 lines (a filter on an aggregate)."""
    lines = Tables(spark, base_dir).lines
    return lines.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 5)


def nested_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order sizes counted per order, then orders counted per size."""
    per_order = Tables(spark, base_dir).lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_items"))
    return per_order.groupBy("n_items").agg(F.count(F.lit(1)).alias("n_orders"))


def dedupe_by_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (order, customer) pairs of the lines."""
    return Tables(spark, base_dir).lines.select("order_id", "customer_id").distinct()


def collect_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product's recipe ids as a sorted array (repeats kept)."""
    ri = Tables(spark, base_dir).recipe_items
    return ri.groupBy("product_id").agg(F.array_sort(F.collect_list("ingredient_id")).alias("ingredient_ids"))


def collect_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's distinct products as a sorted array."""
    lines = Tables(spark, base_dir).lines
    return lines.groupBy("customer_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))


def string_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order's product names joined with ',' in binary order."""
    t = Tables(spark, base_dir)
    named = t.lines.join(t.products, "product_id")
    return named.groupBy("order_id").agg(F.array_join(F.array_sort(F.collect_list("product_name")), ",").alias("names"))


def count_exploded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every excluded id, repeats within a list included."""
    lines = Tables(spark, base_dir).lines
    return (lines.select(F.explode(X.parse_id_list("exclusions")).alias("ingredient_id"))
            .groupBy("ingredient_id").agg(F.count(F.lit(1)).alias("n")))


def aggregate_expression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arithmetic over aggregates: per courier, duration spread and delivered percent."""
    d = Tables(spark, base_dir).deliveries
    ok = F.sum(F.when(F.col("cancellation").isNull(), 1).otherwise(0))
    return d.groupBy("courier_id").agg(
        (F.max("duration") - F.min("duration")).alias("spread"),
        (ok.cast("double") / F.count(F.lit(1)).cast("double") * F.lit(100.0)).alias("delivered_pct"))


# Sorts and limits.

def sort_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Couriers by mean delivered duration, ascending, NULL last."""
    d = delivered(Tables(spark, base_dir).deliveries)
    return (d.groupBy("courier_id").agg(F.avg("duration").alias("avg_duration"))
            .orderBy(F.col("avg_duration").asc_nulls_last(), F.col("courier_id").asc_nulls_last()))


def sort_multi_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered orders sorted by customer, then order."""
    dl = delivered_lines(Tables(spark, base_dir).lines, Tables(spark, base_dir).deliveries)
    return dl.select("customer_id", "order_id").distinct().orderBy("customer_id", "order_id")


def top_k(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The k products with the most lines, ties to the lowest id."""
    lines = Tables(spark, base_dir).lines.filter(F.col("product_id").isNotNull())
    return (lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), "product_id").limit(k))


def sort_within_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order's product ids listed in order of the line's product name."""
    t = Tables(spark, base_dir)
    named = t.lines.join(t.products, "product_id")
    ordered = F.array_sort(F.collect_list(F.struct("product_name", "product_id")))
    return named.groupBy("order_id").agg(F.transform(ordered, lambda x: x["product_id"]).alias("product_ids"))


# Set operations and composition.

def union_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bag union of every excluded and every added id occurrence."""
    lines = Tables(spark, base_dir).lines
    exc = lines.select(F.lit("exclusion").alias("kind"), F.explode(X.parse_id_list("exclusions")).alias("ingredient_id"))
    ext = lines.select(F.lit("extra").alias("kind"), F.explode(X.parse_id_list("extras")).alias("ingredient_id"))
    return exc.unionByName(ext)


def chained_ctes(spark: SparkSession, base_dir: str) -> DataFrame:
    """A named chain: delivered orders, their ratings, then rated share per courier."""
    t = Tables(spark, base_dir)
    done = delivered(t.deliveries).select("order_id", "courier_id")
    rated = t.ratings.select("order_id").distinct()
    marked = done.join(rated.withColumn("rated", F.lit(1)), "order_id", "left")
    return marked.groupBy("courier_id").agg(
        F.count(F.lit(1)).alias("n_delivered"), F.count("rated").alias("n_rated"))


def derived_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of a per-order aggregate: the average order size of delivered orders."""
    t = Tables(spark, base_dir)
    per_order = delivered_lines(t.lines, t.deliveries).groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    return per_order.agg(F.avg("n").alias("avg_items"))


# Scalar and array functions.

def trim_characters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance text with the characters 'k' and 'm' stripped from both ends."""
    raw = Tables(spark, base_dir).raw("raw_deliveries")
    return raw.select("order_id", "distance", X.trim_characters("distance", "km").alias("trimmed"))


def concat_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """'-Extra ' || extras: NULL when the list is NULL."""
    lines = Tables(spark, base_dir).lines
    return lines.select("order_id", F.concat(F.lit("-Extra "), F.col("extras")).alias("part"))


def concat_skip_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extras and exclusions texts concatenated, NULL parts skipped."""
    lines = Tables(spark, base_dir).lines
    return lines.select("order_id", X.concat_skip_nulls("extras", F.lit("|"), "exclusions").alias("mods"))


def number_to_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered percent per courier as plain decimal text."""
    d = Tables(spark, base_dir).deliveries
    agg = d.groupBy("courier_id").agg(
        (F.sum(F.when(F.col("cancellation").isNull(), 1).otherwise(0)).cast("double")
         / F.count(F.lit(1)).cast("double") * F.lit(100.0)).alias("pct"))
    return agg.select("courier_id", X.number_to_text("pct").alias("pct_text"))


def extract_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hour of day of each order time."""
    return Tables(spark, base_dir).lines.select("order_id", F.hour("order_time").alias("order_hour"))


def weekday_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Padded English day name of each order time."""
    return Tables(spark, base_dir).lines.select("order_id", X.weekday_name("order_time").alias("weekday"))


def truncate_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monday of the ISO week of each courier's registration."""
    c = Tables(spark, base_dir).couriers
    return c.select("courier_id", F.date_trunc("week", "registration_date").cast("date").alias("week_monday"))


def add_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registration date plus four days."""
    c = Tables(spark, base_dir).couriers
    return c.select("courier_id", F.date_add("registration_date", 4).alias("plus_four"))


def timestamp_difference(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds from order to pickup for each delivered line."""
    t = Tables(spark, base_dir)
    dl = delivered_lines(t.lines, t.deliveries, "pickup_time")
    return dl.select("order_id", X.seconds_between("order_time", "pickup_time").alias("seconds"))


def interval_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minute field of (pickup - order time) for each delivered line."""
    t = Tables(spark, base_dir)
    dl = delivered_lines(t.lines, t.deliveries, "pickup_time")
    return dl.select("order_id", X.minute_field("order_time", "pickup_time").alias("minute_field"))


def arithmetic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order: lines x unit price difference and the price total."""
    lines = Tables(spark, base_dir).lines
    return lines.groupBy("order_id").agg(
        (F.count(F.lit(1)) * F.lit(2)).alias("double_items"),
        F.sum(X.line_price("product_id")).alias("price"),
        (F.sum(X.line_price("product_id")) - F.count(F.lit(1)) * F.lit(10)).alias("premium"))


def divide(spark: SparkSession, base_dir: str) -> DataFrame:
    """km per minute of each delivery; NULL for a zero or missing duration."""
    d = Tables(spark, base_dir).deliveries
    return d.select("order_id", F.try_divide(F.col("distance"), F.col("duration").cast("double")).alias("km_per_min"))


def split_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extras text split into an integer array (NULL stays NULL)."""
    lines = Tables(spark, base_dir).lines
    return lines.select("order_id", "extras", X.parse_id_list("extras").alias("extra_ids"))


def explode_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per listed extra id; NULL and empty lists give none."""
    lines = Tables(spark, base_dir).lines
    return lines.select("order_id", F.explode(X.parse_id_list("extras")).alias("ingredient_id"))


def array_to_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed exclusion ids written back as text joined by ','."""
    lines = Tables(spark, base_dir).lines
    return lines.select("order_id", F.array_join(X.parse_id_list("exclusions"), ",").alias("exclusions_text"))


# Reference SQL (DuckDB).

_LINES = with_clean_tables
_IDS = "list_filter(list_transform(string_split({c}, ','), lambda x: TRY_CAST(trim(x) AS INTEGER)), lambda x: x IS NOT NULL)"
_DL = DELIVERED_LINES_CTE

DECLARE_TABLE_SQL = "SELECT order_id, rating FROM ratings"
APPEND_ROWS_SQL = "SELECT courier_id, registration_date FROM couriers"
REPLACE_TABLE_SQL = "SELECT product_id, product_name FROM products"
SCAN_TABLE_SQL = "SELECT * FROM raw_deliveries"
MATERIALIZE_QUERY_SQL = _LINES("SELECT * FROM lines")
MATERIALIZE_IF_ABSENT_SQL = _LINES("SELECT order_id, courier_id, pickup_time, distance, duration, cancellation FROM deliveries")
PROJECT_ALIAS_SQL = _LINES("""SELECT order_id AS "order", customer_id AS customer,
    CASE WHEN product_id = 1 THEN 12 ELSE 10 END AS price, CAST(order_time AS DATE) AS order_date FROM lines""")
DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM raw_lines"
CASE_WHEN_SQL = _LINES("""SELECT order_id, CASE WHEN cancellation IS NOT NULL THEN 'cancelled'
    WHEN duration >= 30 THEN 'slow' WHEN duration >= 15 THEN 'normal' WHEN duration IS NOT NULL THEN 'fast'
    ELSE 'unknown' END AS band FROM deliveries""")
NULLIFY_SENTINELS_SQL = """SELECT order_id, customer_id, product_id,
    CASE WHEN exclusions IN ('', 'null') THEN NULL ELSE exclusions END AS exclusions,
    CASE WHEN extras IN ('', 'null') THEN NULL ELSE extras END AS extras, order_time FROM raw_lines"""
FILTER_NULL_SQL = _LINES("""SELECT order_id, courier_id, pickup_time, distance, duration, cancellation
    FROM deliveries WHERE cancellation IS NULL""")
BOOLEAN_LOGIC_SQL = _LINES("""SELECT * FROM lines WHERE (exclusions IS NOT NULL AND extras IS NOT NULL)
    OR (exclusions IS NULL AND extras IS NULL)""")
COMPARE_VALUES_SQL = _LINES("""SELECT order_id, courier_id, pickup_time, distance, duration, cancellation
    FROM deliveries WHERE distance > 10 AND duration >= 30""")
LIKE_SUFFIX_SQL = "SELECT * FROM raw_deliveries WHERE distance LIKE '%km'"
CAST_TEXT_SQL = """SELECT order_id, pickup_time,
    TRY_CAST(trim(CASE WHEN pickup_time IN ('', 'null') THEN NULL ELSE pickup_time END) AS TIMESTAMP) AS pickup_ts
    FROM raw_deliveries"""
ROUND_DECIMAL_SQL = _LINES("""SELECT courier_id, CAST(CAST(CASE WHEN count(distance) > 0 THEN
    sign(sum(CAST(round(distance * 1000000) AS HUGEINT))) * ((abs(sum(CAST(round(distance * 1000000) AS HUGEINT))) * 20
    + count(distance) * 1000000) // (2 * count(distance) * 1000000)) END AS DECIMAL(38,0)) / 10 AS DECIMAL(18,1)) AS avg_km
    FROM deliveries WHERE cancellation IS NULL GROUP BY courier_id""")
JOIN_INNER_SQL = _LINES("""SELECT l.order_id, l.customer_id, l.product_id, d.courier_id, d.cancellation
    FROM lines l JOIN deliveries d ON d.order_id = l.order_id""")
JOIN_LOOKUP_SQL = _LINES("""SELECT l.order_id, l.product_id, p.product_name FROM lines l
    JOIN products p ON p.product_id = l.product_id""")
JOIN_MULTIWAY_SQL = _LINES("""SELECT p.product_name, i.ingredient_name FROM recipe_items r
    JOIN products p ON p.product_id = r.product_id JOIN ingredients i ON i.ingredient_id = r.ingredient_id""")
JOIN_BRIDGE_SQL = _LINES("""SELECT l.order_id, l.product_id, r.ingredient_id, i.ingredient_name FROM lines l
    JOIN recipe_items r ON r.product_id = l.product_id JOIN ingredients i ON i.ingredient_id = r.ingredient_id""")
JOIN_LEFT_COMPOSITE_SQL = _LINES("""SELECT l.order_id, l.product_id, l.extras, n.extra_names FROM lines l
    LEFT JOIN (SELECT m.order_id, m.product_id, m.extras,
                 string_agg(DISTINCT i.ingredient_name, ',' ORDER BY i.ingredient_name) AS extra_names
               FROM line_mods m JOIN ingredients i ON i.ingredient_id = m.ingredient_id WHERE m.kind = 'extra'
               GROUP BY m.order_id, m.product_id, m.extras) n
    ON n.order_id = l.order_id AND n.product_id = l.product_id AND n.extras = l.extras""", LINE_MODIFIERS_CTE)
JOIN_ANTI_SQL = _LINES("""SELECT o.order_id, o.product_id, o.ingredient_id FROM
    (SELECT l.order_id, l.product_id, r.ingredient_id FROM lines l JOIN recipe_items r ON r.product_id = l.product_id) o
    WHERE NOT EXISTS (SELECT 1 FROM line_mods m WHERE m.kind = 'exclusion' AND m.order_id = o.order_id
                      AND m.product_id = o.product_id AND m.ingredient_id = o.ingredient_id)""", LINE_MODIFIERS_CTE)
JOIN_AGGREGATED_SQL = _LINES("""SELECT c.ingredient_id, c.n_items, i.ingredient_name
    FROM (SELECT ingredient_id, count(*) AS n_items FROM line_mods WHERE kind = 'extra' GROUP BY 1) c
    JOIN ingredients i ON i.ingredient_id = c.ingredient_id""", LINE_MODIFIERS_CTE)
COUNT_VALUES_SQL = _LINES("SELECT count(product_id) AS n FROM lines")
COUNT_DISTINCT_SQL = _LINES("SELECT customer_id, count(DISTINCT order_id) AS n_orders FROM lines GROUP BY 1")
GROUP_BY_KEYS_SQL = _LINES("SELECT customer_id, product_id, count(*) AS n FROM lines GROUP BY 1, 2")
GROUP_BY_EXPRESSION_SQL = _LINES("SELECT CAST(order_time AS DATE) AS order_date, count(*) AS n FROM lines GROUP BY 1")
CONDITIONAL_SUM_SQL = _LINES("""SELECT courier_id, count(*) FILTER (WHERE cancellation IS NULL) AS n_delivered,
    count(*) FILTER (WHERE cancellation IS NOT NULL) AS n_cancelled FROM deliveries GROUP BY 1""")
SUM_EXPRESSION_SQL = _LINES("""SELECT CAST(sum(CAST(distance AS DECIMAL(18,6)) * 0.30) AS DECIMAL(28,6)) AS pay
    FROM deliveries WHERE cancellation IS NULL""")
AVERAGE_SQL = _LINES("SELECT courier_id, avg(duration) AS avg_duration FROM deliveries WHERE cancellation IS NULL GROUP BY 1")
MIN_MAX_SQL = _LINES("""SELECT courier_id, min(duration) AS min_duration, max(duration) AS max_duration
    FROM deliveries WHERE cancellation IS NULL GROUP BY 1""")
HAVING_FILTER_SQL = _LINES("SELECT customer_id, count(*) AS n FROM lines GROUP BY 1 HAVING count(*) >= 5")
NESTED_AGGREGATE_SQL = _LINES("""SELECT n_items, count(*) AS n_orders FROM
    (SELECT order_id, count(*) AS n_items FROM lines GROUP BY 1) GROUP BY 1""")
DEDUPE_BY_KEYS_SQL = _LINES("SELECT DISTINCT order_id, customer_id FROM lines")
COLLECT_VALUES_SQL = _LINES("SELECT product_id, list_sort(list(ingredient_id)) AS ingredient_ids FROM recipe_items GROUP BY 1")
COLLECT_DISTINCT_SQL = _LINES("""SELECT customer_id,
    coalesce(list_sort(list(DISTINCT product_id) FILTER (WHERE product_id IS NOT NULL)), []::INTEGER[])
    AS products FROM lines GROUP BY 1""")
STRING_AGGREGATE_SQL = _LINES("""SELECT l.order_id, string_agg(p.product_name, ',' ORDER BY p.product_name) AS names
    FROM lines l JOIN products p ON p.product_id = l.product_id GROUP BY 1""")
COUNT_EXPLODED_SQL = _LINES("SELECT ingredient_id, count(*) AS n FROM line_mods WHERE kind = 'exclusion' GROUP BY 1",
                         LINE_MODIFIERS_CTE)
AGGREGATE_EXPRESSION_SQL = _LINES("""SELECT courier_id, max(duration) - min(duration) AS spread,
    count(*) FILTER (WHERE cancellation IS NULL) / count(*) * 100 AS delivered_pct FROM deliveries GROUP BY 1""")
SORT_ROWS_SQL = _LINES("SELECT courier_id, avg(duration) AS avg_duration FROM deliveries WHERE cancellation IS NULL GROUP BY 1")
SORT_MULTI_KEY_SQL = _LINES("SELECT DISTINCT customer_id, order_id FROM delivered_lines", _DL)
TOP_K_SQL = _LINES("""SELECT product_id, count(*) AS n FROM lines WHERE product_id IS NOT NULL GROUP BY 1
    ORDER BY n DESC, product_id LIMIT 3""")
SORT_WITHIN_GROUP_SQL = _LINES("""SELECT l.order_id, list(l.product_id ORDER BY p.product_name, l.product_id) AS product_ids
    FROM lines l JOIN products p ON p.product_id = l.product_id GROUP BY 1""")
UNION_ALL_SQL = _LINES("SELECT kind, ingredient_id FROM line_mods", LINE_MODIFIERS_CTE)
CHAINED_CTES_SQL = _LINES("""SELECT d.courier_id, count(*) AS n_delivered, count(r.order_id) AS n_rated
    FROM deliveries d LEFT JOIN (SELECT DISTINCT order_id FROM valid_ratings) r ON r.order_id = d.order_id
    WHERE d.cancellation IS NULL GROUP BY 1""")
DERIVED_TABLE_SQL = _LINES("SELECT avg(n) AS avg_items FROM (SELECT order_id, count(*) AS n FROM delivered_lines GROUP BY 1)", _DL)
TRIM_CHARACTERS_SQL = "SELECT order_id, distance, trim(distance, 'km') AS trimmed FROM raw_deliveries"
CONCAT_STRICT_SQL = _LINES("SELECT order_id, '-Extra ' || extras AS part FROM lines")
CONCAT_SKIP_NULLS_SQL = _LINES("SELECT order_id, concat(extras, '|', exclusions) AS mods FROM lines")
NUMBER_TO_TEXT_SQL = _LINES("""SELECT courier_id, regexp_replace(CAST(count(*) FILTER (WHERE cancellation IS NULL)
    / count(*) * 100 AS VARCHAR), '\\.0$', '') AS pct_text FROM deliveries GROUP BY 1""")
EXTRACT_HOUR_SQL = _LINES("SELECT order_id, hour(order_time)::INTEGER AS order_hour FROM lines")
WEEKDAY_NAME_SQL = _LINES("SELECT order_id, rpad(dayname(order_time), 9, ' ') AS weekday FROM lines")
TRUNCATE_WEEK_SQL = _LINES("SELECT courier_id, CAST(date_trunc('week', registration_date) AS DATE) AS week_monday FROM clean_couriers")
ADD_INTERVAL_SQL = _LINES("SELECT courier_id, CAST(registration_date + INTERVAL 4 DAY AS DATE) AS plus_four FROM clean_couriers")
TIMESTAMP_DIFFERENCE_SQL = _LINES("""SELECT order_id, (epoch(pickup_time) - epoch(order_time))::BIGINT AS seconds
    FROM delivered_lines""", _DL)
INTERVAL_MINUTE_SQL = _LINES("""SELECT order_id, (sign(epoch(pickup_time) - epoch(order_time)) *
    ((abs(epoch(pickup_time) - epoch(order_time))::BIGINT // 60) % 60))::BIGINT AS minute_field FROM delivered_lines""", _DL)
ARITHMETIC_SQL = _LINES("""SELECT order_id, count(*) * 2 AS double_items, sum(CASE WHEN product_id = 1 THEN 12 ELSE 10 END) AS price,
    sum(CASE WHEN product_id = 1 THEN 12 ELSE 10 END) - count(*) * 10 AS premium FROM lines GROUP BY 1""")
DIVIDE_SQL = _LINES("SELECT order_id, distance / NULLIF(duration, 0) AS km_per_min FROM deliveries")
SPLIT_LIST_SQL = _LINES(f"SELECT order_id, extras, CASE WHEN extras IS NOT NULL THEN {_IDS.format(c='extras')} END AS extra_ids FROM lines")
EXPLODE_LIST_SQL = _LINES("SELECT order_id, ingredient_id FROM line_mods WHERE kind = 'extra'", LINE_MODIFIERS_CTE)
ARRAY_TO_TEXT_SQL = _LINES(f"""SELECT order_id, CASE WHEN exclusions IS NOT NULL THEN
    array_to_string({_IDS.format(c='exclusions')}, ',') END AS exclusions_text FROM lines""")
_FUNCTIONS = [
    declare_table, append_rows, replace_table, scan_table, materialize_query, materialize_if_absent, retype_columns,
    project_alias, distinct_rows, case_when, nullify_sentinels, filter_null, boolean_logic, compare_values,
    like_suffix, cast_text, round_decimal,
    join_inner, join_lookup, join_multiway, join_bridge, join_left_composite, join_anti, join_aggregated,
    count_values, count_distinct, group_by_keys, group_by_expression, conditional_sum, sum_expression, average,
    min_max, having_filter, nested_aggregate, dedupe_by_keys, collect_values, collect_distinct, string_aggregate,
    count_exploded, aggregate_expression,
    sort_rows, sort_multi_key, top_k, sort_within_group,
    union_all, chained_ctes, derived_table,
    trim_characters, concat_strict, concat_skip_nulls, number_to_text, extract_hour, weekday_name, truncate_week,
    add_interval, timestamp_difference, interval_minute, arithmetic, divide, split_list, explode_list, array_to_text,
]

JOBS = {f.__name__: (f, globals().get(f.__name__.upper() + "_SQL")) for f in _FUNCTIONS}
