"""Golden results on the seed tables, worked out by hand from the definitions."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from parcelsight.plans import couriers, orders, pricing
from seed import SEED, write_tables


@pytest.fixture(scope="module")
def base(spark):
    return write_tables(spark, tempfile.mkdtemp(prefix="seed-"), SEED)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_order_counts(spark, base):
    assert rows(orders.run_items_ordered(spark, base)) == [(13,)]
    assert rows(orders.run_unique_orders(spark, base)) == [(10,)]
    assert rows(orders.run_delivered_by_courier(spark, base)) == [(1, 4), (2, 3), (3, 1)]
    assert rows(orders.run_delivered_by_product(spark, base)) == [(1, "Meatlovers", 8), (2, "Vegetarian", 3)]


def test_customer_product_mix(spark, base):
    got = rows(orders.run_customer_product_mix(spark, base))
    assert got == sorted([(101, "Meatlovers", 2), (102, "Meatlovers", 2), (103, "Meatlovers", 2),
                          (104, "Meatlovers", 3), (101, "Vegetarian", 1), (102, "Vegetarian", 1),
                          (103, "Vegetarian", 1), (105, "Vegetarian", 1)])


def test_order_sizes_and_changes(spark, base):
    sizes = orders.run_items_per_delivered_order(spark, base).collect()
    assert sizes[0]["n_items"] == 2
    assert sorted(tuple(r) for r in sizes) == sorted([(3, 2), (4, 2), (10, 2), (1, 1), (2, 1), (5, 1), (7, 1), (8, 1)])
    assert rows(orders.run_changes_by_customer(spark, base)) == [
        (101, 2, 0), (102, 3, 0), (103, 0, 2), (104, 1, 2), (105, 0, 1)]
    assert rows(orders.run_both_modifiers(spark, base)) == [(10, 104, 1)]


def test_volume(spark, base):
    assert rows(orders.run_volume_by_hour(spark, base)) == sorted([(18, 3), (21, 3), (23, 3), (13, 2), (11, 1), (19, 1)])
    assert rows(orders.run_volume_by_weekday(spark, base)) == sorted(
        [("Wednesday", 5), ("Saturday ", 4), ("Thursday ", 3), ("Friday   ", 1)])


def test_courier_metrics(spark, base):
    assert rows(couriers.run_weekly_signups(spark, base)) == sorted([
        (2, dt.date(2021, 1, 1)), (1, dt.date(2021, 1, 8)), (1, dt.date(2021, 1, 15))])
    assert rows(couriers.run_pickup_time_by_courier(spark, base)) == [
        (1, Decimal("15.3")), (2, Decimal("22.0")), (3, Decimal("10.0"))]
    assert rows(couriers.run_prep_time_by_order_size(spark, base)) == [(1, Decimal("12.0")), (2, Decimal("21.7"))]
    assert rows(couriers.run_distance_by_customer(spark, base)) == [
        (101, Decimal("20.0")), (102, Decimal("16.7")), (103, Decimal("23.4")), (104, Decimal("10.0")),
        (105, Decimal("25.0"))]
    assert rows(couriers.run_duration_range(spark, base)) == [(30,)]


def test_speed_and_success(spark, base):
    assert rows(couriers.run_delivery_speed(spark, base)) == sorted([
        (1, 1, Decimal("37.5")), (1, 2, Decimal("44.4")), (1, 3, Decimal("40.2")), (1, 10, Decimal("60.0")),
        (2, 4, Decimal("35.1")), (2, 7, Decimal("60.0")), (2, 8, Decimal("93.6")), (3, 5, Decimal("40.0"))])
    assert rows(couriers.run_courier_success_rate(spark, base)) == [(1, "100%"), (2, "75%"), (3, "50%")]


def test_delivery_summary(spark, base):
    got = {r["order_id"]: r for r in couriers.run_delivery_summary(spark, base).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 7, 8, 10]
    speeds = {k: v["speed_kmh"] for k, v in got.items()}
    assert speeds == {1: Decimal("37.80"), 2: Decimal("44.40"), 3: Decimal("40.20"), 4: Decimal("35.40"),
                      5: Decimal("40.20"), 7: Decimal("60.00"), 8: Decimal("93.60"), 10: Decimal("60.00")}
    assert got[4]["pickup_minutes"] == Decimal("29.0") and got[4]["n_items"] == 2


def test_pricing(spark, base):
    assert rows(pricing.run_revenue(spark, base)) == [(126,)]
    assert rows(pricing.run_revenue_with_extras(spark, base)) == [(126, 4, 130)]
    assert rows(pricing.run_net_revenue(spark, base)) == [(126, Decimal("57.6"), Decimal("68.4"))]
