"""Streaming fact and weekly demand end equal to the batch tables, and resume cleanly."""

import datetime as dt
import os
import tempfile

from restock.operators import cleaning, demand
from restock.sources.readers import parse_order_dates
from restock.streaming import order_stream
from tests.rows import line, raw_lines


def arrivals():
    """Made-up deliveries in loaded_at order: resends, a copy, a late line, a cancelled first try."""
    def t(day):
        return dt.datetime(2023, 3, day, 8)

    return [
        [line(order_item_id=1, loaded_at=t(6)), line(order_item_id=2, order_status="Cancelled", loaded_at=t(6)),
         line(order_item_id=3, product_id="B", product_name="Bench", loaded_at=t(6))],
        [line(order_item_id=1, order_item_quantity=7, loaded_at=t(8)), line(order_item_id=2, loaded_at=t(8)),
         line(order_item_id=4, order_date="2022-11-14", loaded_at=t(9))],
        [line(order_item_id=4, order_date="2022-11-14", loaded_at=t(9)),
         line(order_item_id=5, order_id=2, order_date="2023-03-07", loaded_at=t(10))],
        [line(order_item_id=6, order_date="2022-11-15", product_id="C", product_name="Chair", loaded_at=t(11))],
    ]


def write_files(spark, folder, batches):
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"b{i}")
        raw_lines(spark, rows).coalesce(1).write.parquet(path)
        part = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
        target = os.path.join(folder, f"arrival-{i:03d}.parquet")
        os.rename(os.path.join(path, part), target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def batch_tables(spark, batches):
    lines = parse_order_dates(raw_lines(spark, [r for b in batches for r in b]))
    fact = cleaning.fact_order_lines(lines)
    return fact, demand.weekly_demand(fact, cleaning.dim_products(lines))


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_fact_stream_equals_batch_and_resumes(spark):
    batches = arrivals()
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    write_files(spark, src, batches[:3])
    first = order_stream.ingest_fact_stream(spark, src, out)
    assert same(first, batch_tables(spark, batches[:3])[0])
    extra = tempfile.mkdtemp(prefix="extra-")
    write_files(spark, extra, batches[3:])
    os.rename(os.path.join(extra, "arrival-000.parquet"), os.path.join(src, "arrival-003.parquet"))
    again = order_stream.ingest_fact_stream(spark, src, out)
    assert same(again, batch_tables(spark, batches)[0])
    assert {r.order_item_id: r.quantity for r in again.collect()}[1] == 3


def test_weekly_stream_updates_old_weeks(spark):
    batches = arrivals()
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    write_files(spark, src, batches)
    weekly = order_stream.weekly_demand_stream(spark, src, out)
    assert same(weekly, batch_tables(spark, batches)[1])
    assert dt.date(2022, 11, 14) in {r.week_start for r in weekly.collect()}


def test_weekly_stream_leaves_untouched_weeks_as_stored(spark):
    out = tempfile.mkdtemp(prefix="out-")

    def files():
        found = {}
        for week in os.listdir(f"{out}/weekly"):
            if week.startswith("week_start="):
                found[week] = {f for f in os.listdir(f"{out}/weekly/{week}") if f.startswith("part-")}
        return found

    # The stored line of product B has no name yet, so weekly demand can't show it.
    order_stream.merge_weekly_batch(spark, raw_lines(spark, [
        line(order_item_id=1, order_date="2023-01-02"), line(order_item_id=2, order_date="2023-01-09"),
        line(order_item_id=3, order_date="2023-01-09", product_id="B", product_name=None)]), out, 0)
    before = files()
    later = raw_lines(spark, [line(order_item_id=4, order_date="2023-01-16"),
                              line(order_item_id=5, order_date="2023-01-16", product_id="B", product_name="Bench")])
    order_stream.merge_weekly_batch(spark, later, out, 1)
    after = files()
    assert after["week_start=2023-01-02"] == before["week_start=2023-01-02"]
    assert after["week_start=2023-01-09"] != before["week_start=2023-01-09"] and len(after) == 3
    rows = sorted(map(str, spark.read.parquet(f"{out}/weekly").collect()))
    assert len(rows) == 5
    order_stream.merge_weekly_batch(spark, later, out, 1)
    assert sorted(map(str, spark.read.parquet(f"{out}/weekly").collect())) == rows
    assert files()["week_start=2023-01-02"] == before["week_start=2023-01-02"]


def test_streams_read_only_what_the_store_needs(spark, monkeypatch):
    src, read, run = tempfile.mkdtemp(prefix="src-"), [], order_stream._run
    write_files(spark, src, arrivals()[:1])
    monkeypatch.setattr(order_stream, "_run", lambda stream, *args: read.append(set(stream.columns)) or run(stream, *args))
    order_stream.ingest_fact_stream(spark, src, tempfile.mkdtemp(prefix="out-"))
    order_stream.weekly_demand_stream(spark, src, tempfile.mkdtemp(prefix="out-"))
    assert read[1] - read[0] == {"product_name", "category", "margin_pct"} and "sales" not in read[1]
