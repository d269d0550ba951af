"""What customers do over time and what they order together or leave out."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import expressions as X
from ..operators.cleaning import with_clean_tables
from ..session import stored
from ..sources.tables import Tables
from .ingredients import LINE_MODIFIERS_CTE

MIN_SHARE = 0.0001  # of all lines that must make a set of changes
MIN_LINES = 5


def customer_retention(raw_lines: DataFrame) -> DataFrame:
    """Per month of first order and months since then: customers who ordered, and their share.

    Rows are reduced to one per customer and month before anything is shuffled, so a
    customer never brings more rows to a task than there are months.
    """
    month = F.trunc(F.to_date("order_time"), "month").alias("month")
    active = raw_lines.select("customer_id", month).distinct()
    cohort = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counted = cohort.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("n_customers"))
    everyone = F.max("n_customers").over(Window.partitionBy("cohort_month"))  # all of them ordered in the first month
    return counted.select("cohort_month", "months_since", "n_customers",
                          (F.col("n_customers") / everyone).alias("share"))


def products_ordered_together(raw_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of known products that share an order, with their lift over chance.

    Orders are reduced to their distinct products and equal baskets are counted before
    pairs are formed, so the pairs grow with the variety of baskets, not with the orders.
    """
    known = raw_lines.join(products.select("product_id"), "product_id", "left_semi")
    baskets = (known.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("basket"))
               .groupBy("basket").agg(F.count(F.lit(1)).alias("n")))
    # A product paired with itself counts the orders that hold it.
    pairs = F.flatten(F.transform("basket", lambda a: F.transform(
        F.filter("basket", lambda b: b >= a), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    counts = (baskets.select(F.explode(pairs).alias("p"), "n")
              .groupBy(F.col("p.a").alias("product_a"), F.col("p.b").alias("product_b")).agg(F.sum("n").alias("n_orders")))
    single = counts.where("product_a = product_b")
    first = single.select("product_a", F.col("n_orders").alias("n_a"))
    second = single.select("product_b", F.col("n_orders").alias("n_b"))
    orders = baskets.agg(F.sum("n").cast("double").alias("n")).scalar()
    return (counts.where("product_a < product_b").join(first, "product_a").join(second, "product_b")
            .select("product_a", "product_b", "n_orders",
                    (F.col("n_orders") * orders / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift")))


def excluded_share_by_recipe(lines: DataFrame, recipe_items: DataFrame, products: DataFrame,
                             ingredients: DataFrame) -> DataFrame:
    """Per product and standard ingredient: lines of the product, and how many leave the ingredient out.

    One pass counts each line once under no ingredient and once under each that it leaves out.
    """
    left_out = F.coalesce(F.array_distinct(X.parse_id_list("exclusions")), F.array().cast("array<int>"))
    counts = (lines.select("product_id", F.explode(F.concat(F.array(F.lit(None).cast("int")), left_out)).alias("id"))
              .groupBy("product_id", "id").agg(F.count(F.lit(1)).alias("n")))
    per_product = counts.groupBy("product_id").agg(
        F.max(F.when(F.col("id").isNull(), F.col("n"))).alias("n_items"),
        F.map_from_entries(F.collect_list(F.when(F.col("id").isNotNull(), F.struct("id", "n")))).alias("left_out"))
    recipe = recipe_items.distinct().join(products, "product_id").join(ingredients, "ingredient_id")
    n_items = F.coalesce("n_items", F.lit(0))
    n_excluded = F.coalesce(F.try_element_at("left_out", F.col("ingredient_id")), F.lit(0))
    return recipe.join(per_product, "product_id", "left").select(
        "product_id", "ingredient_id", "product_name", "ingredient_name", n_items.alias("n_items"),
        n_excluded.alias("n_excluded"), F.when(n_items > 0, n_excluded / n_items).alias("share"))


def changes_made_together(lines: DataFrame, ingredients: DataFrame, min_share: float = MIN_SHARE,
                          min_lines: int = MIN_LINES) -> DataFrame:
    """Sets of two or more ingredient changes that enough lines share, with their lift over chance.

    A change is '-' or '+' and the id of a known ingredient. Frequent sets of any size come from
    FP-growth, which hands each change the compressed lines that end with it, so no task sees all
    lines and no set is tried that too few lines hold.
    """
    known = ingredients.agg(F.collect_set("ingredient_id")).scalar()

    def known_ids(ids: str) -> F.Column:
        return F.array_intersect(F.coalesce(X.parse_id_list(ids), F.array().cast("array<int>")), known)

    def changes(ids: str, sign: str) -> F.Column:
        return F.transform(ids, lambda i: F.concat(F.lit(sign), i.cast("string")))
    baskets = (lines.select(known_ids("exclusions").alias("left_out"), known_ids("extras").alias("added"))
               .select(F.concat(changes("left_out", "-"), changes("added", "+")).alias("items")))
    baskets = stored(baskets, "line-changes")  # lines are cleaned once, however often their changes are read
    several = baskets.where(F.size("items") > 1)  # a line with one change adds to no set of two
    total, held = baskets.agg(F.count(F.lit(1)), F.count_if(F.size("items") > 1)).first()
    enough = max(min_lines, min_share * total)
    # FP-growth wants a share of the baskets; half a line less keeps rounding from losing a set.
    share = min(1.0, max(0.0, (enough - 0.5) / max(1, held)))
    sets = (FPGrowth(itemsCol="items", minSupport=share).fit(several).freqItemsets
            .where((F.col("freq") >= enough) & (F.size("items") > 1)).select(F.array_sort("items").alias("changes"), F.col("freq").alias("n_items")))
    single = (baskets.select(F.explode("items").alias("change")).groupBy("change")
              .agg((F.count(F.lit(1)) / total).alias("share")))
    return (sets.select("*", F.explode("changes").alias("change")).join(single, "change")
            .groupBy("changes", "n_items").agg((F.first("n_items") / total / F.product("share")).alias("lift")))


# Jobs over a folder of raw tables.

def run_customer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_retention(Tables(spark, base_dir).raw("raw_lines"))


def run_products_ordered_together(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return products_ordered_together(t.raw("raw_lines"), t.products)


def run_excluded_share_by_recipe(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return excluded_share_by_recipe(t.lines, t.recipe_items, t.products, t.ingredients)


def run_changes_made_together(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return changes_made_together(t.lines, t.ingredients)


# Reference SQL (DuckDB).

CUSTOMER_RETENTION_SQL = """
WITH firsts AS (
  SELECT customer_id, CAST(date_trunc('month', min(order_time)) AS DATE) AS cohort_month FROM raw_lines GROUP BY customer_id)
SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, l.order_time) AS INTEGER) AS months_since,
  count(DISTINCT l.customer_id) AS n_customers,
  count(DISTINCT l.customer_id) / (SELECT count(*) FROM firsts g WHERE g.cohort_month = f.cohort_month) AS share
FROM firsts f JOIN raw_lines l ON l.customer_id = f.customer_id GROUP BY 1, 2"""
PRODUCTS_ORDERED_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM raw_lines WHERE product_id IN (SELECT product_id FROM products)),
holders AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders,
  count(*) * (SELECT count(DISTINCT order_id) FROM held)
    / ((SELECT n FROM holders h WHERE h.product_id = a.product_id) * (SELECT n FROM holders h WHERE h.product_id = b.product_id)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2"""
EXCLUDED_SHARE_BY_RECIPE_SQL = with_clean_tables("""
SELECT r.product_id, r.ingredient_id, p.product_name, i.ingredient_name,
  count(l.line_id) AS n_items, count(m.line_id) AS n_excluded,
  CASE WHEN count(l.line_id) > 0 THEN count(m.line_id) / count(l.line_id) END AS share
FROM (SELECT DISTINCT * FROM recipe_items) r JOIN products p ON p.product_id = r.product_id
JOIN ingredients i ON i.ingredient_id = r.ingredient_id
LEFT JOIN lines_n l ON l.product_id = r.product_id
LEFT JOIN (SELECT DISTINCT line_id, ingredient_id FROM line_mods WHERE kind = 'exclusion') m
  ON m.line_id = l.line_id AND m.ingredient_id = r.ingredient_id
GROUP BY ALL""", LINE_MODIFIERS_CTE)
