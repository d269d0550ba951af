"""Product suggestions for customers of two tastes, and against later orders."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from table_folders import data_dir
from parcelsight.plans import suggestions
from parcelsight.sources.tables import Tables

LINES = "customer_id long, product_id int, order_time timestamp_ntz"


def test_customers_get_what_their_like_order(spark):
    # Made up for the test: products 1 to 3 go together, and so do 4 to 6; 7 is new and 9 is not in the register.
    before, after = dt.datetime(2025, 9, 30), dt.datetime(2025, 10, 1)
    rows = [(c, p, before) for c in range(10) for p in (1, 2, 3)] + [(c, p, before) for c in range(10, 30) for p in (4, 5, 6)]
    rows += [(100, 1, before), (100, 1, before), (100, 9, before), (100, 2, after), (101, 4, before), (102, 9, before),
             (103, None, before), (104, 1, after), *[(105, p, before) for p in range(1, 7)]]
    products = spark.createDataFrame([(p,) for p in range(1, 8)], "product_id int")
    found = {}
    for r in suggestions.suggest_products(spark.createDataFrame(rows, LINES), products, k=2).orderBy("customer_id", "position").collect():
        found.setdefault(r["customer_id"], []).append((r["position"], r["product_id"]))
    assert found[100] == [(1, 2), (2, 3)]
    assert found[101] == [(1, 5), (2, 6)]
    assert found[105] == [(1, 7)]
    assert not {102, 103, 104} & found.keys()
    assert suggestions.suggest_products(spark.createDataFrame([], LINES), products).count() == 0


def test_suggestions_are_ordered_later(spark):
    """At least 0.8 times as many hits as the products that most customers ordered."""
    t = Tables(spark, data_dir("sf0.01"))
    late = F.col("order_time") >= F.lit(suggestions.CUTOFF).cast("timestamp_ntz")
    pairs = t.raw("raw_lines").join(t.products, "product_id", "left_semi").select("customer_id", "product_id", late.alias("late")).distinct().collect()
    past, later = ({(r[0], r[1]) for r in pairs if r[2] == when} for when in (False, True))
    popular = [p for p, _ in Counter(p for _, p in past).most_common()]
    customers = {c for c, _ in past}
    usual = sum((c, p) in later for c in customers for p in [p for p in popular if (c, p) not in past][:3])
    found = {(r["customer_id"], r["product_id"]) for r in suggestions.suggest_products(t.raw("raw_lines"), t.products).collect()}
    assert not found & past
    assert len(found & later) >= 0.8 * usual > 0
