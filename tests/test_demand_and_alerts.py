"""Alerts over several runs, stored summaries, change sets and forecasts, against plain versions."""

import datetime as dt
import tempfile
from collections import Counter, defaultdict
from itertools import combinations

import pandas as pd
from pyspark.sql import functions as F

from parcelsight.plans import activity, customers, demand
from parcelsight.sources.tables import Tables
from parcelsight.streaming import alerts
from table_folders import data_dir


def due_alerts(records, max_wait=dt.timedelta(hours=36)):
    """Order ids whose time is up, from all records so far."""
    now, first, delivered = max(r.received_at for r in records), {}, defaultdict(list)
    for r in records:
        if r.source == "line":
            first[r.order_id] = min(first.get(r.order_id, r.received_at), r.received_at)
        else:
            delivered[r.order_id].append(r.received_at)
    return sorted(o for o, t in first.items() if t + max_wait < now and not any(d <= t + max_wait for d in delivered[o]))


def test_alerts_come_when_their_time_is_up(spark):
    """The log of the small folder arrives in three files; the stream is stopped and started between them."""
    log = spark.read.parquet(f"{data_dir('sf0.001')}/arrivals.parquet")
    ordered = sorted(log.collect(), key=lambda r: r["received_at"])
    folder, sent = tempfile.mkdtemp(prefix="intake-"), 0
    size = len(ordered) // 3 + 1
    for n in range(3):  # cut anywhere, also between records received together
        spark.createDataFrame(ordered[n * size:(n + 1) * size], log.schema).coalesce(1).write.parquet(f"{folder}/arrivals-{n}.parquet")
        found = sorted(r["order_id"] for r in alerts.run_missing_delivery_alerts(spark, folder).collect())
        assert found == due_alerts(ordered[:(n + 1) * size])
        assert len(found) > sent
        sent = len(found)
    assert alerts.run_missing_delivery_alerts(spark, folder).count() == sent


def test_late_lines_start_no_second_wait(spark):
    # Made up for the test: hours after the first record, with repeats, late lines and late deliveries.
    start, folder = dt.datetime(2025, 3, 1), tempfile.mkdtemp(prefix="intake-")
    files = [[(1, "line", 0), (2, "line", 1), (3, "delivery", 1), (3, "line", 2), (5, "line", 4)], [(2, "delivery", 37), (5, "delivery", 41)],
             [(1, "line", 60), (2, "line", 60), (6, "line", 60), (5, "line", 61), (1, "delivery", 62)], [(1, "line", 200), (4, "line", 200)]]
    for n, records in enumerate(files):
        rows = [(o, s, None, start + dt.timedelta(hours=h)) for o, s, h in records]
        spark.createDataFrame(rows, "order_id long, source string, order_time timestamp_ntz, received_at timestamp_ntz").write.parquet(
            f"{folder}/arrivals-{n}.parquet")
        found = [r["order_id"] for r in alerts.run_missing_delivery_alerts(spark, folder).collect()]
        assert sorted(found) == [[], [1, 5], [1, 5], [1, 5, 6]][n]


def test_active_customers_from_stored_summaries(spark):
    base = data_dir("sf0.01")
    found = {r[0]: r[1:] for r in activity.run_active_customers(spark, base).collect()}
    lines = pd.read_parquet(f"{base}/raw_lines.parquet", columns=["customer_id", "order_time"])
    by_day = lines.groupby(lines.order_time.dt.date).customer_id.agg(set).to_dict()
    first, last = min(by_day), max(by_day)
    assert sorted(found) == [first + dt.timedelta(days=n) for n in range((last - first).days + 1)]
    for n, place in ((1, 0), (7, 1), (30, 2)):
        close = 0
        for day, counts in found.items():
            exact = len(set().union(*(by_day.get(day - dt.timedelta(days=i), set()) for i in range(n))))
            close += abs(counts[place] - exact) <= 0.05 * exact
        assert close >= 0.95 * len(found)


def test_late_lines_change_only_their_dates(spark):
    # Made up for the test.
    def lines(*rows):
        return spark.createDataFrame([(c, dt.datetime(2025, 5, d, 12)) for c, d in rows], "customer_id long, order_time timestamp_ntz")
    root = tempfile.mkdtemp(prefix="summaries-")
    before = {r[0].day: bytes(r[1]) for r in activity.store_summaries(spark, root, lines((1, 1), (2, 1), (1, 2), (3, 5))).collect()}
    stored = activity.store_summaries(spark, root, lines((2, 1), (9, 2), (4, 3)), add=True)
    after = {r[0].day: bytes(r[1]) for r in stored.collect()}
    assert sorted(after) == [1, 2, 3, 5] and after[5] == before[5]
    found = [tuple(r)[1:] for r in activity.active_customers(stored, (1, 2)).orderBy("activity_date").collect()]
    assert found == [(2, 2), (2, 3), (1, 3), (0, 1), (1, 1)]


def test_changes_made_together(spark):
    t = Tables(spark, data_dir("sf0.01"))
    known = {r[0] for r in t.ingredients.select("ingredient_id").collect()}
    counts, total = Counter(), 0
    for r in t.lines.collect():
        total += 1
        items = {s + str(int(i)) for s, ids in (("-", r["exclusions"]), ("+", r["extras"])) for i in (ids or "").split(",") if i.strip() and int(i) in known}
        for size in range(1, 5):
            counts.update(combinations(sorted(items), size))
    enough = max(5, 0.0003 * total)
    wanted = {s: n for s, n in counts.items() if n >= enough and len(s) > 1}
    found = {tuple(r["changes"]): r for r in customers.changes_made_together(t.lines, t.ingredients, 0.0003).collect() if len(r["changes"]) < 5}
    assert wanted and {s: r["n_items"] for s, r in found.items()} == wanted
    for items, r in found.items():
        chance = 1.0
        for i in items:
            chance *= counts[i,] / total
        assert abs(r["lift"] - r["n_items"] / total / chance) < 1e-6 * r["lift"]
    assert customers.changes_made_together(t.lines.where("false"), t.ingredients).count() == 0


def test_changes_made_together_reads_lines_once(spark):
    t = Tables(spark, data_dir("sf0.001"))
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch
    customers.changes_made_together(t.lines.mapInArrow(counted, t.lines.schema), t.ingredients).collect()
    assert read.value == t.lines.count()


def test_forecast_is_as_good_as_the_mean_of_the_hour(spark):
    base = data_dir("sf0.01")
    found = demand.run_forecast_hourly_items(spark, base).toPandas().sort_values("hour_start")
    cutoff = pd.Timestamp(demand.CUTOFF)
    assert list(found.hour_start) == list(pd.date_range(cutoff, periods=672, freq="h"))
    lines = Tables(spark, base).lines.select("order_time").toPandas().order_time
    counts = lines.dt.floor("h").value_counts()
    assert list(found.n_items) == [counts.get(h, 0) for h in found.hour_start]
    past, days = lines[lines < cutoff], (cutoff - lines.min().normalize()).days
    plain = found.hour_start.dt.hour.map(past.dt.hour.value_counts() / days)
    assert (found.expected_items - found.n_items).abs().mean() <= 1.1 * (plain - found.n_items).abs().mean()
    assert (found.expected_items >= 0).all()


def test_forecast_without_a_past(spark):
    counts = demand.hourly_counts(Tables(spark, data_dir("sf0.001")).lines)
    model = demand.learn_hourly_items(counts, "2001-01-01 00:00:00")
    assert [r["expected_items"] for r in demand.forecast_hourly_items(model, "2001-01-01 00:00:00", 1).collect()] == [None] * 24
