"""Streams and incremental merges: files arriving over time, replayed batches, restarts.

The landing folders are built from the sf0.001 tables by splitting them into
several files with Spark; no row is invented.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from table_folders import data_dir
from parcelsight.operators import cleaning, incremental
from parcelsight.plans import pricing
from parcelsight.sources import tables
from parcelsight.sources.tables import read_table
from parcelsight.streaming import jobs


def split_into_files(spark, base, table, folder, parts):
    """Write ``table`` as ``parts`` files named <table>-<i>.parquet, by a hash of the order id."""
    df = read_table(spark, base, table)
    bucket = F.pmod(F.xxhash64("order_id"), F.lit(parts))
    for i in range(parts):
        df.filter(bucket == i).coalesce(1).write.parquet(os.path.join(folder, f"{table}-{i}.parquet"))


@pytest.fixture()
def landing(spark):
    base = data_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="landing-")
    for small in ["products", "recipes", "ingredients", "couriers", "ratings"]:
        read_table(spark, base, small).write.parquet(os.path.join(folder, f"{small}.parquet"))
    return base, folder


def expected_lines(spark, base):
    return cleaning.clean_lines(read_table(spark, base, "raw_lines")).collect()


def test_lines_stream_across_restarts(spark, landing):
    base, folder = landing
    staging = tempfile.mkdtemp(prefix="staging-")
    split_into_files(spark, base, "raw_lines", staging, 3)
    files = sorted(os.listdir(staging))
    os.rename(os.path.join(staging, files[0]), os.path.join(folder, files[0]))
    first = jobs.run_stream_clean_lines(spark, folder).count()
    assert first > 0
    for f in files[1:]:
        os.rename(os.path.join(staging, f), os.path.join(folder, f))
    got = jobs.run_stream_clean_lines(spark, folder).collect()
    assert_same_rows(got, expected_lines(spark, base))
    again = jobs.run_stream_clean_lines(spark, folder).collect()
    assert_same_rows(again, got)


def test_replayed_batch_changes_nothing(spark):
    base = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="replay-")
    raw = read_table(spark, base, "raw_lines")
    half = F.pmod(F.xxhash64("order_id", "product_id"), F.lit(2))
    incremental.insert_new_lines(spark, raw.filter(half == 0), root, 0)
    incremental.insert_new_lines(spark, raw, root, 1)
    incremental.insert_new_lines(spark, raw, root, 1)
    assert_same_rows(incremental.current_lines(spark, root).collect(), expected_lines(spark, base))


def test_upsert_keeps_one_row_per_order(spark):
    base = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="upsert-")
    raw = read_table(spark, base, "raw_deliveries")
    incremental.upsert_deliveries(spark, raw, root, 0)
    incremental.upsert_deliveries(spark, raw.filter(F.col("order_id") % 2 == 0), root, 1)
    got = incremental.current_deliveries(spark, root)
    assert got.count() == got.select("order_id").distinct().count()
    assert_same_rows(got.collect(), cleaning.clean_deliveries(raw).collect())


def test_daily_revenue_with_either_side_late(spark, landing):
    base, folder = landing
    split_into_files(spark, base, "raw_deliveries", folder, 1)
    first = jobs.run_stream_daily_revenue(spark, folder)
    assert first.count() == 0
    split_into_files(spark, base, "raw_lines", folder, 2)
    got = jobs.run_stream_daily_revenue(spark, folder).collect()
    lines = cleaning.clean_lines(read_table(spark, base, "raw_lines"))
    deliveries = cleaning.clean_deliveries(read_table(spark, base, "raw_deliveries"))
    assert_same_rows(got, pricing.revenue_by_day(lines, deliveries).collect())


def test_many_batches_are_read_from_few_folders(spark, monkeypatch):
    """Ten batches, written together by threes: lines as the merge of all files, deliveries as the newest record."""
    monkeypatch.setattr(tables, "BATCHES_TOGETHER", 3)
    base, root = data_dir("sf0.001"), tempfile.mkdtemp(prefix="batches-")
    raw, records = read_table(spark, base, "raw_lines"), read_table(spark, base, "raw_deliveries")
    for batch in range(10):
        incremental.insert_new_lines(spark, raw.filter(F.pmod(F.xxhash64("order_id"), F.lit(10)) <= batch), root, batch)
        changed = records.filter(F.col("order_id") % 10 >= batch).withColumn("courier_id", F.lit(batch).cast("long"))
        incremental.upsert_deliveries(spark, changed, root, batch)

    def check():
        assert_same_rows(incremental.current_lines(spark, root).collect(), expected_lines(spark, base))
        got = incremental.current_deliveries(spark, root)
        assert got.where("courier_id != order_id % 10").count() == 0
        assert got.count() == records.select("order_id").distinct().count()
    check()
    folders = {f.split("/attempt=")[0] for f in incremental.current_deliveries(spark, root).inputFiles()}
    assert sorted(f.rsplit("/", 1)[1] for f in folders) == ["batch_id=9", "together=0", "together=1", "together=2"]
    # Batches that were written together already can still be replayed.
    incremental.insert_new_lines(spark, raw.filter(F.pmod(F.xxhash64("order_id"), F.lit(10)) <= 1), root, 1)
    incremental.upsert_deliveries(spark, records.filter(F.col("order_id") % 10 >= 9).withColumn("courier_id", F.lit(9).cast("long")), root, 9)
    check()
    earlier = tables.committed_batches(spark, root, incremental.DELIVERIES_LOG, before=4)
    assert {r[0] for r in earlier.select("batch_id").distinct().collect()} == {0, 1, 2, 3}


def test_courier_counts_across_files(spark, landing):
    """Each order counts once, though every file repeats the records of the one before."""
    base, folder = landing
    raw = read_table(spark, base, "raw_deliveries")
    for n in range(3):
        part = raw.filter(F.pmod(F.xxhash64("order_id"), F.lit(3)) <= n)
        part.coalesce(1).write.parquet(os.path.join(folder, f"raw_deliveries-{n}.parquet"))
        got = {r["courier_id"]: tuple(r)[1:] for r in jobs.run_stream_courier_status(spark, folder).collect()}
        ok = F.col("cancellation").isNull()
        wanted = cleaning.clean_deliveries(part).groupBy("courier_id").agg(F.count("*"), F.count_if(ok), F.count_if(~ok))
        assert got == {r["courier_id"]: tuple(r)[1:] for r in wanted.collect()}


def overlapping_files(spark, base, table, folder, n):
    """File ``n`` of three: each repeats a third of the rows of the file before it."""
    third = F.pmod(F.xxhash64("order_id"), F.lit(3))
    part = read_table(spark, base, table).filter((third == n) | (third == n - 1))
    part.coalesce(1).write.parquet(os.path.join(folder, f"{table}-{n}.parquet"))


def test_daily_revenue_keeps_its_history_on_disk(spark, landing):
    """Lines and deliveries arrive in files that overlap, deliveries one file behind; no row is kept as streaming state."""
    base, folder = landing
    for n in range(4):
        if n < 3:
            overlapping_files(spark, base, "raw_lines", folder, n)
        if n > 0:
            overlapping_files(spark, base, "raw_deliveries", folder, n - 1)
        got = jobs.run_stream_daily_revenue(spark, folder).collect()
        there = F.pmod(F.xxhash64("order_id"), F.lit(3)) < n
        lines = cleaning.clean_lines(read_table(spark, base, "raw_lines").filter(there))
        deliveries = cleaning.clean_deliveries(read_table(spark, base, "raw_deliveries"))
        assert_same_rows(got, pricing.revenue_by_day(lines, deliveries).collect())
    assert not os.path.exists(os.path.join(jobs.stream_root(spark, folder, "stream_daily_revenue"), "checkpoint", "state"))


def test_order_board_keeps_its_history_on_disk(spark, landing):
    base, folder = landing
    for n in range(3):
        overlapping_files(spark, base, "raw_lines", folder, n)
    overlapping_files(spark, base, "raw_deliveries", folder, 1)
    jobs.run_stream_order_status(spark, folder)
    overlapping_files(spark, base, "raw_deliveries", folder, 2)
    got = {r["order_id"]: (r["n_items"], r["status"]) for r in jobs.run_stream_order_status(spark, folder).collect()}
    items = {r[0]: r[1] for r in cleaning.clean_lines(read_table(spark, base, "raw_lines")).groupBy("order_id").count().collect()}
    reasons = {r["order_id"]: r["cancellation"] for r in cleaning.clean_deliveries(read_table(spark, base, "raw_deliveries")).collect()}
    assert got == {o: (items.get(o, 0), "open" if o not in reasons else "cancelled" if reasons[o] else "delivered")
                   for o in items.keys() | reasons.keys()}
    assert not os.path.exists(os.path.join(jobs.stream_root(spark, folder, "stream_order_status"), "checkpoint", "state"))
