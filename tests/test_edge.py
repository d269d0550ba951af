"""Edge cases on tiny tables built here. All rows are made up for the tests."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from parcelsight.functions import expressions as X
from parcelsight.operators import cleaning
from parcelsight.plans import couriers, orders, pricing, preparation
from parcelsight.sources.tables import read_table
from seed import write_tables

T0 = dt.datetime(2024, 3, 4, 12, 0, 0)

PRODUCTS = [(1, "Classic"), (2, "Garden")]
RECIPES = [(1, "1, 2, 3"), (2, "2,3,4")]
INGREDIENTS = [(1, "Basil"), (2, "Cheese"), (3, "Garlic"), (4, "Olive")]


def tables(lines, deliveries, ratings=(), couriers_rows=((1, dt.date(2024, 1, 1)),)):
    return {"raw_lines": list(lines), "raw_deliveries": list(deliveries), "ratings": list(ratings),
            "couriers": list(couriers_rows), "products": PRODUCTS, "recipes": RECIPES, "ingredients": INGREDIENTS}


@pytest.fixture(scope="module")
def edge_dir(spark):
    lines = [
        (1, 10, 1, None, "1, 1", T0),            # repeated extra id
        (1, 10, 2, "null", "99", T0),            # unknown extra id only
        (2, 11, 77, "", "", T0),                 # unknown product
        (3, 12, 1, "2", "4", T0),                # order without delivery row
        (4, 13, 1, None, "3", T0),               # tie partner for the top extra
        (5, 14, 1, None, "3", T0),
        (6, 15, 1, None, None, T0),              # zero duration
        (7, 16, 1, None, None, T0),              # empty distance
        (8, 17, 1, None, None, T0),              # junk distance
    ]
    deliveries = [
        (1, 1, "2024-03-04 12:15:40", "10km", "20 mins", None),
        (2, 1, "2024-03-04 12:10:00", "5", "10", "Kitchen closed early"),
        (4, 1, "2024-03-04 11:54:30", "4 km", "12minutes", "null"),
        (5, 2, "2024-03-04 13:15:40", "3", "9", None),
        (6, 2, "2024-03-04 12:20:00", "7.5", "0", None),
        (7, 2, "2024-03-04 12:20:00", "", "15", None),
        (8, 2, "2024-03-04 12:20:00", "far", "15", None),
    ]
    return write_tables(spark, tempfile.mkdtemp(prefix="edge-"), tables(lines, deliveries))


@pytest.fixture(scope="module")
def empty_dir(spark):
    return write_tables(spark, tempfile.mkdtemp(prefix="empty-"), tables([], [], couriers_rows=[]))


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return tuple(rows[0])


def test_line_without_delivery_counts_only_where_all_orders_count(spark, edge_dir):
    assert one(orders.run_items_ordered(spark, edge_dir)) == (9,)
    delivered = [r["order_id"] for r in orders.run_items_per_delivered_order(spark, edge_dir).collect()]
    assert 3 not in delivered and 2 not in delivered


def test_prices_and_extras(spark, edge_dir):
    # delivered: order 1 (Classic + Garden), 4, 5, 6, 7, 8 (all Classic); order 2 is cancelled
    assert one(pricing.run_revenue(spark, edge_dir)) == (12 + 10 + 12 * 5,)
    base, extra, total = one(pricing.run_revenue_with_extras(spark, edge_dir))
    assert (base, extra) == (12 + 10 + 12 * 5, 1 + 1 + 1)
    assert total == base + extra


def test_speed_null_on_zero_or_missing(spark, edge_dir):
    speed = {r["order_id"]: r["speed_kmh"] for r in couriers.run_delivery_speed(spark, edge_dir).collect()}
    assert speed[6] is None and speed[7] is None and speed[8] is None
    assert speed[1] == Decimal("30.0")
    assert speed[5] == Decimal("20.0")


def test_quarantine_keeps_raw_text(spark, edge_dir):
    raw = read_table(spark, edge_dir, "raw_deliveries")
    q = cleaning.delivery_quarantine(raw).collect()
    assert [(r["order_id"], r["distance"], r["bad_fields"]) for r in q] == [(8, "far", ["distance"])]
    typed = {r["order_id"]: r for r in preparation.run_clean_deliveries(spark, edge_dir).collect()}
    assert typed[7]["distance"] is None and typed[8]["distance"] is None and typed[8]["duration"] == 15


def test_minute_field_sign(spark, edge_dir):
    summary = {r["order_id"]: r for r in couriers.run_delivery_summary(spark, edge_dir).collect()}
    assert summary[4]["pickup_minutes"] == Decimal("-5.0")
    assert summary[1]["pickup_minutes"] == Decimal("15.0")


def test_exact_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(49, 4), (-49, 4), (247, 20), (1, 3), (2, 3), (0, 5)], "n long, d long")
    got = [r[0] for r in df.select(X.round_ratio("n", "d", 1)).collect()]
    assert got == [Decimal("12.3"), Decimal("-12.3"), Decimal("12.4"), Decimal("0.3"), Decimal("0.7"), Decimal("0.0")]


def test_number_text(spark):
    df = spark.createDataFrame([(75.0,), (200.0 / 3,), (1e-4,), (0.0,), (100.0,), (12.5,)], "x double")
    got = [r[0] for r in df.select(X.number_to_text("x")).collect()]
    assert got == ["75", "66.66666666666667", "0.0001", "0", "100", "12.5"]


def test_id_list_parsing(spark):
    df = spark.createDataFrame([("2, 6",), ("2,6, 6",), ("",), (None,), (" 7 ",), ("1,,2",)], "s string")
    got = [r[0] for r in df.select(X.parse_id_list("s")).collect()]
    assert got == [[2, 6], [2, 6, 6], [], None, [7], [1, 2]]


def test_weekday_and_week_label(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 4, 1, 0),), (dt.datetime(2024, 3, 10, 23, 0),)],
                               "t timestamp_ntz")
    got = df.select(X.weekday_name("t"), X.week_label(F.to_date("t"))).collect()
    assert [tuple(r) for r in got] == [("Monday   ", dt.date(2024, 3, 8)), ("Sunday   ", dt.date(2024, 3, 8))]


@pytest.fixture(scope="module")
def weekly_dir(spark):
    later = T0 + dt.timedelta(hours=2)
    next_week = T0 + dt.timedelta(days=7)
    lines = [
        (1, 10, 1, None, None, T0),              # order placed over two times: the earlier one counts
        (1, 10, 2, None, None, later),
        (1, 10, 2, None, None, later),           # whole-row repeat
        (2, 11, 1, None, None, T0),              # cancelled
        (3, 12, 1, None, None, next_week),       # delivered the following week
    ]
    deliveries = [
        (1, 1, "2024-03-04 12:15:30", "10", "20", None),
        (2, 1, None, None, None, "Customer Cancellation"),
        (3, 1, "2024-03-11 12:30:00", "5", "10", None),
        (9, 1, "2024-03-04 13:00:00", "3", "5", None),   # delivery record with no lines
    ]
    ratings = [(1, 4), (1, 4), (1, 2), (1, 9), (2, 5), (9, 1)]
    return write_tables(spark, tempfile.mkdtemp(prefix="weekly-"), tables(lines, deliveries, ratings))


def test_courier_weekly_scorecard(spark, weekly_dir):
    rows = {(r["courier_id"], r["week_start"]): tuple(r)[2:]
            for r in couriers.run_courier_weekly_scorecard(spark, weekly_dir).collect()}
    assert rows == {
        (1, dt.date(2024, 3, 4)): (1, 1, Decimal("15.5"), 3.0),
        (1, dt.date(2024, 3, 11)): (1, 0, Decimal("30.0"), None),
    }


def test_order_size_distribution(spark, weekly_dir):
    rows = {r["n_items"]: (r["n_orders"], r["revenue"])
            for r in pricing.run_order_size_distribution(spark, weekly_dir).collect()}
    assert rows == {2: (1, 22), 1: (1, 12)}
