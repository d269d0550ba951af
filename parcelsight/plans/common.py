"""Building blocks shared by the analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import expressions as X


def delivered(deliveries: DataFrame) -> DataFrame:
    """Deliveries that were not cancelled."""
    return deliveries.filter(F.col("cancellation").isNull())


def delivered_lines(lines: DataFrame, deliveries: DataFrame, *delivery_columns: str) -> DataFrame:
    """Lines whose order has a delivery with NULL cancellation, with chosen delivery columns.

    The cleaned deliveries are already hash-partitioned on ``order_id``, so only
    the lines side is exchanged for this join.
    """
    d = delivered(deliveries).select("order_id", *delivery_columns)
    return lines.join(d, "order_id", "inner")


def order_line_counts(lines: DataFrame, *keys: str) -> DataFrame:
    """Per order (plus ``keys``): number of lines, lines with a product, and their price.

    Partial aggregation combines each order's lines map-side, and the result,
    one row per order, is the smaller input of any later per-order join.
    """
    return lines.groupBy("order_id", *keys).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count("product_id").alias("n_products"),
        F.sum(X.line_price("product_id")).alias("price"),
    )


def known_ids(ingredients: DataFrame) -> DataFrame:
    return ingredients.select("ingredient_id").distinct()
