"""Jobs whose promise is more than one fixed result: accuracy, laws, plans and restarts."""

import datetime as dt
import os
import re
import shutil
from statistics import median

from table_folders import data_dir
from parcelsight.operators import cleaning
from parcelsight.plans import accounts, couriers, customers, delivery_times, pricing, sql_operators
from parcelsight.session import dataset_key
from parcelsight.sources import schemas
from parcelsight.sources.tables import Tables
from parcelsight.streaming import jobs as streaming


def at(text):
    return dt.datetime.fromisoformat(text)


def test_predicted_minutes_halve_the_error_of_the_median(spark):
    base = data_dir("sf0.01")
    found = delivery_times.run_predict_delivery_minutes(spark, base).collect()
    t = Tables(spark, base)
    orders = t.deliveries.where("cancellation is null and duration is not null").join(delivery_times.order_times(t.lines), "order_id")
    usual = median(r["duration"] for r in orders.where("order_time < timestamp_ntz'2025-10-01'").collect())
    timed = [r for r in found if r["duration"] is not None]
    assert all(r["predicted_minutes"] > 0 for r in found) and timed
    assert (sum(abs(r["duration"] - r["predicted_minutes"]) for r in timed)
            <= 0.5 * sum(abs(r["duration"] - usual) for r in timed))


def test_prediction_without_a_past_is_null(spark):
    orders = spark.createDataFrame([(1, at("2025-11-01T10:00"), 20, 3.0)],
                                   "order_id long, order_time timestamp_ntz, duration int, distance double")
    model = delivery_times.learn_delivery_minutes(orders.where("false"))
    assert delivery_times.predict_delivery_minutes(orders, model).first()["predicted_minutes"] is None
    # A missing distance, and one that was never driven, still get an answer.
    odd = spark.createDataFrame([(2, at("2025-11-01T10:00"), None, None), (3, at("2025-11-01T10:00"), None, 9.5)], orders.schema)
    found = delivery_times.predict_delivery_minutes(odd, delivery_times.learn_delivery_minutes(orders)).collect()
    assert {r["order_id"]: round(r["predicted_minutes"]) for r in found} == {2: 20, 3: 63}


def test_peak_load_across_midnight(spark):
    rows = [(1, 7, at("2024-01-01T23:50"), 1.0, 30, None), (2, 7, at("2024-01-02T00:10"), 1.0, 10, None),
            (3, 7, at("2024-01-02T00:20"), 1.0, 10, None), (4, 7, at("2024-01-02T09:00"), 1.0, 10, "made up")]
    peak = delivery_times.courier_peak_load(spark.createDataFrame(rows, schemas.DELIVERIES)).collect()
    assert [tuple(r) for r in peak] == [(7, 3, 2, at("2024-01-02T00:10"))]


def test_weeks_count_from_the_start_date_both_ways(spark):
    days = ["2020-12-31", "2021-01-01", "2021-01-07", "2021-01-08", None]
    rows = [(n, d and dt.date.fromisoformat(d)) for n, d in enumerate(days)]
    found = accounts.signups_from_start_date(spark.createDataFrame(rows, schemas.COURIERS)).collect()
    assert {r["week_start"]: r["n_signups"] for r in found} == {
        dt.date(2020, 12, 25): 1, dt.date(2021, 1, 1): 2, dt.date(2021, 1, 8): 1, None: 1}


def test_order_table_agrees_with_lines_and_retention_with_customers(spark):
    base = data_dir("sf0.001")
    t = Tables(spark, base)
    table = accounts.run_build_order_table(spark, base)
    assert table.agg({"n_items": "sum"}).first()[0] == t.lines.count()
    retention = customers.run_customer_retention(spark, base).where("months_since = 0").collect()
    assert all(r["share"] == 1 for r in retention)
    assert sum(r["n_customers"] for r in retention) == t.raw("raw_lines").select("customer_id").distinct().count()


def test_order_board_goes_on_where_it_stopped(spark, tmp_path):
    source, base = data_dir("sf0.001"), str(tmp_path)
    shutil.copy(os.path.join(source, "raw_deliveries.parquet"), os.path.join(base, "raw_deliveries-1.parquet"))
    spark.createDataFrame([], schemas.RAW_LINES).coalesce(1).write.parquet(os.path.join(base, "raw_lines-0.parquet"))
    first = streaming.run_stream_order_status(spark, base)
    assert first.where("n_items > 0").isEmpty() and not first.isEmpty()
    for name in ("raw_lines-1.parquet", "raw_lines-2.parquet"):  # the second is a repeat
        shutil.copy(os.path.join(source, "raw_lines.parquet"), os.path.join(base, name))
    board = {tuple(r) for r in streaming.run_stream_order_status(spark, base).collect()}
    assert board == {tuple(r) for r in streaming.run_stream_order_status(spark, source).collect()}


def test_order_board_can_run_until_stopped(spark):
    query = streaming.start_order_status(spark, data_dir("sf0.001"))
    assert query.isActive
    query.processAllAvailable()
    query.stop()
    assert not query.isActive


def test_storage_key_of_a_remote_folder(monkeypatch, tmp_path):
    before = dataset_key("hdfs://store/raw"), dataset_key(str(tmp_path))
    monkeypatch.chdir(tmp_path)
    assert (dataset_key("hdfs://store/raw/"), dataset_key(".")) == before


def test_averages_join_lines_before_grouping(spark):
    """Lines are exchanged twice: for their distinct rows and for the join."""
    t, plans = Tables(spark, data_dir("sf0.001")), []
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for job in (couriers.pickup_time_by_courier, couriers.distance_by_customer):
            plans.append(job(t.lines, t.deliveries)._jdf.queryExecution().executedPlan().toString())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    for plan in plans:  # the other two are the deliveries and the result
        assert plan.count("Exchange hashpartitioning") == 4, plan


def test_only_unparseable_records_are_shuffled_for_quarantine(spark):
    # Made up for the test.
    raw = spark.createDataFrame([(1, 7, None, "n/a", "25", None)] * 3 + [(2, 7, None, "3km", "25 mins", None)],
                                "order_id long, courier_id long, pickup_time string, distance string, duration string, cancellation string")
    bad = cleaning.delivery_quarantine(raw)
    assert [(r["order_id"], r["distance"], r["bad_fields"]) for r in bad.collect()] == [(1, "n/a", ["distance"])]
    plan = bad._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Filter")


def test_retyped_columns(spark, tmp_path):
    # Made up for the test: the unit forms couriers type, junk, and nothing.
    raw = [(1, 7, "2025-01-02 03:04:05", "12.5km", "25 minutes", None), (2, 7, "null", "13 km", "30mins", ""), (3, 7, "", "n/a", "", None),
           (1, 7, "2025-01-02 03:04:05", "12.5km", "25 minutes", None)]
    spark.createDataFrame(raw, schemas.RAW_SCHEMAS["raw_deliveries"]).write.parquet(f"{tmp_path}/raw_deliveries.parquet")
    found = {r["order_id"]: tuple(r)[1:] for r in sql_operators.retype_columns(spark, str(tmp_path)).collect()}
    assert found == {1: (12.5, 25, at("2025-01-02 03:04:05")), 2: (13.0, 30, None), 3: (None, None, None)}


def test_a_mistyped_distance_does_not_stop_the_prediction(spark):
    # Made up for the test.
    orders = spark.createDataFrame([(1, at("2025-01-01"), 20, 2.0), (2, at("2025-01-01"), 30, 99999999999.0)],
                                   "order_id long, order_time timestamp_ntz, duration int, distance double")
    found = delivery_times.predict_delivery_minutes(orders, delivery_times.learn_delivery_minutes(orders)).collect()
    assert len(found) == 2 and all(1 <= r["predicted_minutes"] < 1000 for r in found)


def test_revenue_counts_extras_within_lines(spark):
    """No row is made for each extra, so a task holds no more rows than lines."""
    for job in (pricing.run_revenue_with_extras, pricing.run_revenue_per_line):
        assert "Generate" not in job(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()


def test_order_table_counts_extras_within_lines(spark):
    t = Tables(spark, data_dir("sf0.001"))
    table = accounts.order_table(t.lines, t.deliveries, t.ratings, t.ingredients)
    assert "Generate" not in table._jdf.queryExecution().optimizedPlan().toString()
    assert table.agg({"amount": "sum"}).first()[0] == pricing.revenue_per_line(t.lines, t.deliveries, t.ingredients).first()["revenue"]
