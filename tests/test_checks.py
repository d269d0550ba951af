"""Jobs whose result has no exact SQL statement, checked against brute force;
invariants between jobs; and plan shape (no Python evaluation, no cartesian product,
repeats combined map-side before the central join's exchanges)."""

import math
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from table_folders import data_dir
from parcelsight.catalog import JOBS
from parcelsight.plans import couriers, orders, pricing, quality
from parcelsight.sources.tables import Tables


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


def test_approx_customers_by_month_within_five_percent(spark, base):
    got = {r["month"]: r["n_customers"] for r in pricing.run_approx_customers_by_month(spark, base).collect()}
    raw = Tables(spark, base).raw("raw_lines")
    exact = {r["month"]: r["n"] for r in raw.groupBy(F.trunc(F.to_date("order_time"), "month").alias("month"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    close = sum(1 for m in exact if abs(got[m] - exact[m]) <= 0.05 * exact[m])
    assert close >= 0.95 * len(exact)


def test_approx_duration_quantiles_rank_bounds(spark, base):
    got = {r["courier_id"]: r for r in couriers.run_approx_duration_quantiles(spark, base).collect()}
    d = Tables(spark, base).deliveries.filter(F.col("cancellation").isNull() & F.col("duration").isNotNull())
    pdf = d.select("courier_id", "duration").toPandas()
    for courier, grp in pdf.groupby("courier_id", dropna=False):
        key = None if pd.isna(courier) else int(courier)
        values = sorted(grp["duration"].tolist())
        n = len(values)
        row = got[key]
        assert row["n_delivered"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            v = row[col]
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_ratings_latest_brute_force(spark, base):
    got = {r["order_id"]: r["rating"] for r in quality.run_ratings_latest(spark, base).collect()}
    pdf = pd.read_parquet(f"{base}/ratings.parquet")
    pdf = pdf[pdf["rating"].between(1, 5)]
    expected = pdf.groupby("order_id")["rating"].last().to_dict()
    assert got == {int(k): int(v) for k, v in expected.items()}


def test_volume_invariants(spark, base):
    total = orders.run_items_ordered(spark, base).first()[0]
    by_hour = orders.run_volume_by_hour(spark, base).agg(F.sum("n_items")).first()[0]
    by_day = orders.run_volume_by_weekday(spark, base).agg(F.sum("n_items")).first()[0]
    assert total == by_hour == by_day
    changes = orders.run_changes_by_customer(spark, base).agg(F.sum(F.col("n_unchanged") + F.col("n_changed"))).first()[0]
    t = Tables(spark, base)
    delivered = t.lines.join(t.deliveries.filter(F.col("cancellation").isNull()), "order_id").count()
    assert changes == delivered


PLAN_JOBS = [name for name, (fn, _) in JOBS.items()
             if fn.__module__.split(".")[-1] in {"orders", "couriers", "ingredients", "pricing", "quality"}]


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plan_has_no_python_or_cartesian_step(spark, name):
    plan = JOBS[name][0](spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in plan, f"{name}: {bad}"


def test_central_join_combines_repeats_before_shuffling(spark, base):
    """Repeats are collapsed map-side before any exchange, and the deliveries'
    de-duplication exchange on order_id is the one the join reuses."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        t = Tables(spark, base)
        df = orders.items_per_delivered_order(t.lines, t.deliveries)
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "SortMergeJoin" in plan
    lines = plan.splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    on_order_only = [i for i in exchanges if re.search(r"hashpartitioning\(order_id#\d+L, \d+\)", lines[i])]
    assert len(on_order_only) == 2, plan
    assert len(exchanges) == 3, plan
    for i in exchanges:
        below = lines[i + 1]
        if "Sort [" in below:
            below = lines[i + 2]
        assert "Aggregate" in below and "partial" in below or "functions=[]" in below, plan
