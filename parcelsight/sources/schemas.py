"""Declared schemas of the raw and cleaned tables. Every column is nullable."""

from pyspark.sql import types as T

RAW_LINES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.IntegerType()),
    T.StructField("exclusions", T.StringType()),
    T.StructField("extras", T.StringType()),
    T.StructField("order_time", T.TimestampNTZType()),
])

RAW_DELIVERIES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("courier_id", T.LongType()),
    T.StructField("pickup_time", T.StringType()),
    T.StructField("distance", T.StringType()),
    T.StructField("duration", T.StringType()),
    T.StructField("cancellation", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
])

COURIERS = T.StructType([
    T.StructField("courier_id", T.LongType()),
    T.StructField("registration_date", T.DateType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.IntegerType()),
    T.StructField("product_name", T.StringType()),
])

RECIPES = T.StructType([
    T.StructField("product_id", T.IntegerType()),
    T.StructField("ingredient_ids", T.StringType()),
])

INGREDIENTS = T.StructType([
    T.StructField("ingredient_id", T.IntegerType()),
    T.StructField("ingredient_name", T.StringType()),
])

PRICES = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("price", T.DecimalType(8, 2)),
])

ARRIVALS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("order_time", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

# Cleaned outputs.
LINES = RAW_LINES

DELIVERIES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("courier_id", T.LongType()),
    T.StructField("pickup_time", T.TimestampNTZType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("duration", T.IntegerType()),
    T.StructField("cancellation", T.StringType()),
])

RECIPE_ITEMS = T.StructType([
    T.StructField("product_id", T.IntegerType()),
    T.StructField("ingredient_id", T.IntegerType()),
])

RAW_SCHEMAS = {
    "raw_lines": RAW_LINES,
    "raw_deliveries": RAW_DELIVERIES,
    "ratings": RATINGS,
    "couriers": COURIERS,
    "products": PRODUCTS,
    "recipes": RECIPES,
    "ingredients": INGREDIENTS,
    "prices": PRICES,
    "arrivals": ARRIVALS,
}
