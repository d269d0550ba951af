"""Products to suggest to each customer, learned from what all customers order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import Tables

CUTOFF = "2025-10-01 00:00:00"
SUGGESTIONS = 3


def suggest_products(raw_lines: DataFrame, products: DataFrame, cutoff: str = CUTOFF, k: int = SUGGESTIONS) -> DataFrame:
    """For each customer up to ``k`` products they had not ordered before ``cutoff``, the best first.

    A product counts every customer who ordered it, once for each product they share with this
    one; ties go to the smaller product_id. Only lines before ``cutoff`` with a product of the
    register count; customers without any get no suggestion. The counts of all product pairs go
    to every task, which suits a register of up to a few thousand products.
    """
    past = raw_lines.where(F.col("order_time") < F.lit(cutoff).cast("timestamp_ntz"))
    known = past.join(products.select("product_id"), "product_id", "left_semi")
    histories = known.groupBy("customer_id").agg(F.array_sort(F.collect_set("product_id")).alias("ordered"))
    # Equal histories are counted before pairs are formed.
    pairs = (histories.groupBy("ordered").agg(F.count(F.lit(1)).alias("n"))
             .select("n", "ordered", F.explode("ordered").alias("given")).select("n", "given", F.explode("ordered").alias("product_id"))
             .groupBy("given", "product_id").agg(F.sum("n").alias("n")))
    register = products.agg(F.array_sort(F.collect_set("product_id"))).scalar()
    # For each product the customers it shares with every product of the register, in its order.
    shared = (pairs.groupBy("given").agg(F.map_from_entries(F.collect_list(F.struct("product_id", "n"))).alias("counts"))
              .withColumn("register", register)
              .select("given", F.transform("register", lambda p: F.coalesce(F.col("counts")[p], F.lit(0))).alias("counts")))
    model = shared.agg(F.map_from_entries(F.collect_list(F.struct("given", "counts")))).scalar()
    rows = histories.withColumn("register", register).withColumn("model", model).select(
        "customer_id", "ordered", "register", F.transform("ordered", lambda p: F.col("model")[p]).alias("counts"))
    scored = F.transform("register", lambda p, i: F.struct(
        (-F.aggregate("counts", F.lit(0).cast("long"), lambda total, c: total + c[i])).alias("order"), p.alias("product_id")))
    best = F.slice(F.array_sort(F.filter(scored, lambda s: ~F.array_contains("ordered", s["product_id"]))), 1, k)
    return (rows.select("customer_id", F.posexplode(best).alias("at", "best"))
            .select("customer_id", (F.col("at") + 1).alias("position"), "best.product_id"))


def run_suggest_products(spark: SparkSession, base_dir: str, cutoff: str = CUTOFF, k: int = SUGGESTIONS) -> DataFrame:
    t = Tables(spark, base_dir)
    return suggest_products(t.raw("raw_lines"), t.products, cutoff, k)


# Reference SQL (DuckDB).

SUGGEST_PRODUCTS_SQL = """
WITH past AS (
  SELECT DISTINCT customer_id, product_id FROM raw_lines
  WHERE order_time < TIMESTAMP '2025-10-01' AND product_id IN (SELECT product_id FROM products)),
shared AS (
  SELECT a.product_id AS given, b.product_id, count(*) AS n FROM past a JOIN past b USING (customer_id) GROUP BY 1, 2),
scored AS (
  SELECT h.customer_id, p.product_id, coalesce(sum(s.n), 0) AS score
  FROM past h CROSS JOIN products p LEFT JOIN shared s ON s.given = h.product_id AND s.product_id = p.product_id
  GROUP BY 1, 2)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS INTEGER) AS position,
  product_id
FROM scored ANTI JOIN past USING (customer_id, product_id)
QUALIFY position <= 3"""
