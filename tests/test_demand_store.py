"""Deliveries merged into a store end equal to a full run, and leave what they don't touch."""

import datetime as dt
import glob
import os
import re

import pytest
from pyspark.sql import functions as F

from restock.operators import cleaning, demand, features
from restock.plans import jobs
from restock.plans.demand_store import BUCKETS, DemandStore, id_bucket
from restock.sources import readers
from tests.rows import line, raw_lines


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def files(store, table):
    """Data files of a stored table by partition folder."""
    found = {}
    for path in glob.glob(f"{store.root}/{table}/**/part-*.parquet", recursive=True):
        found.setdefault(os.path.relpath(os.path.dirname(path), f"{store.root}/{table}"), set()).add(os.path.basename(path))
    return found


def merge(store, rows, delivery):
    store.merge(readers.parse_order_dates(raw_lines(store.spark, rows)), delivery)


@pytest.fixture(scope="module")
def reloaded(spark, odd_dir, tmp_path_factory):
    """A store that took a later delivery twice, and what the job reported each time."""
    store = DemandStore(spark, str(tmp_path_factory.mktemp("store")))
    counts = []
    for name in ("order_lines", "order_line_batch", "order_line_batch"):
        rows = jobs.incremental_reload_job(spark, store.root, readers.table_path(odd_dir, name)).collect()
        counts.append((dict(map(tuple, rows)), files(store, "weekly"), files(store, "monthly")))
    return store, counts


def test_merged_demand_equals_a_full_run(reloaded):
    store, _ = reloaded
    assert same(store.weekly, demand.weekly_demand(store.fact, store.products))
    assert same(store.monthly, demand.monthly_demand(store.fact, store.products))


def test_stored_rows_win(spark, odd_dir, reloaded):
    store, _ = reloaded
    first, later = (readers.scan_order_lines(spark, readers.table_path(odd_dir, t)) for t in ("order_lines", "order_line_batch"))
    fact, new = cleaning.fact_order_lines(first), cleaning.fact_order_lines(later)
    assert same(store.fact, jobs.load_insert_if_absent(fact, new, "order_item_id"))
    assert same(store.products, jobs.load_insert_if_absent(cleaning.dim_products(first), cleaning.dim_products(later), "product_id"))


def test_the_same_delivery_again_changes_nothing(reloaded):
    _, (_, once, twice) = reloaded
    assert once == twice


def test_a_delivery_meets_only_its_own_ids(spark, tmp_path):
    store = DemandStore(spark, str(tmp_path))
    merge(store, [line(order_item_id=i) for i in range(1, 400)], 0)
    merge(store, [line(order_item_id=i) for i in range(400, 500)], 1)
    assert len(files(store, "fact")) > BUCKETS
    rows = raw_lines(spark, [line(order_item_id=7), line(order_item_id=700)])
    own = {r[0] for r in rows.select(id_bucket(F.col("order_item_id"))).collect()}
    read = store.stored_ids(readers.parse_order_dates(rows), 2)
    paths = {r[0] for r in read.select("order_item_id", F.input_file_name()).select(F.input_file_name()).distinct().collect()}
    assert paths and all(int(p.split("id_bucket=")[1].split("/")[0]) in own for p in paths)
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*id_bucket#\d+ IN", plan) and "GreaterThanOrEqual(order_item_id,7)" in plan
    assert "ReadSchema: struct<order_item_id:bigint>" in plan


def test_untouched_weeks_and_months_keep_their_files(spark, tmp_path):
    store = DemandStore(spark, str(tmp_path))
    merge(store, [line(order_item_id=1, order_date="2023-01-02"), line(order_item_id=2, order_date="2023-02-06"),
                  line(order_item_id=3, order_date="2023-03-06", product_id="B", product_name=None)], 0)
    weekly, monthly = files(store, "weekly"), files(store, "monthly")
    assert set(weekly) == {"week_start=2023-01-02", "week_start=2023-02-06"}  # B has no name yet
    # A late line for February, and a name for B, whose only line was in March.
    merge(store, [line(order_item_id=4, order_date="2023-02-07"), line(order_item_id=5, order_date=None, product_id="B")], 1)
    after = files(store, "weekly")
    assert after["week_start=2023-01-02"] == weekly["week_start=2023-01-02"]
    assert after["week_start=2023-02-06"] != weekly["week_start=2023-02-06"] and "week_start=2023-03-06" in after
    assert files(store, "monthly")["month_start=2023-01-01"] == monthly["month_start=2023-01-01"]
    assert same(store.weekly, demand.weekly_demand(store.fact, store.products))


def test_orders_that_arrive_in_parts_count_once(spark, tmp_path):
    store = DemandStore(spark, str(tmp_path))
    for delivery in range(3):
        merge(store, [line(order_item_id=delivery, order_id=1), line(order_item_id=10 + delivery, order_id=5 + delivery)], delivery)
    assert [(r.order_count, r.total_quantity) for r in store.weekly.collect()] == [(4, 18)]


def test_a_delivery_that_failed_half_way_is_merged_whole(spark, tmp_path, monkeypatch):
    store = DemandStore(spark, str(tmp_path))
    merge(store, [line(order_item_id=1)], 0)
    late = [line(order_item_id=1, order_item_quantity=9), line(order_item_id=2, order_id=2), line(order_item_id=3, order_date="2022-05-02")]
    with monkeypatch.context() as broken:
        broken.setattr(DemandStore, "_merge_keys", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merge(store, late, 1)
    assert store.fact.count() == 3 and store.weekly.count() == 1
    merge(store, late, 1)
    assert {(r.week_start, r.total_quantity, r.order_count) for r in store.weekly.collect()} == {
        (dt.date(2023, 3, 6), 6, 2), (dt.date(2022, 5, 2), 3, 1)}


def test_deliveries_without_lines(spark, tmp_path):
    store = DemandStore(spark, str(tmp_path))
    merge(store, [], 0)
    assert store.fact.count() == store.weekly.count() == store.monthly.count() == 0 and store.next_delivery() == 0
    merge(store, [line()], 0)
    merge(store, [], 1)
    assert store.weekly.count() == 1


def rounded(matrix):
    return matrix.select(*[F.round(c, 9).alias(c) if t == "double" else c for c, t in matrix.dtypes])


def test_a_delivery_works_out_only_features_that_look_back_on_it(spark, tmp_path):
    store, monday = DemandStore(spark, str(tmp_path)), dt.date(2021, 1, 4)
    week = lambda n: monday + dt.timedelta(weeks=n)
    rows = [line(order_item_id=1000 * s + n, order_id=n, order_date=str(week(n)), product_id=p, order_item_quantity=1 + n * (s + 3) % 7)
            for s, p in enumerate("AB") for n in range(70) if n != 4]
    merge(store, rows, 0)
    store.refresh_features(0)
    before = files(store, "features")
    # More demand in a week of A, and B's first demand in another.
    merge(store, [line(order_item_id=5001, order_date=str(week(10)), product_id="A"),
                  line(order_item_id=5002, order_date=str(week(4)), product_id="B")], 1)
    store.refresh_features(1)
    assert same(rounded(store.features), rounded(features.feature_matrix(store.weekly)))
    written = {(r.product_id, r.week_start) for r in store.read("features").where("delivery = 1").collect()}
    assert written == {("A", week(n)) for n in [*range(10, 23), 62]} | {("B", week(n)) for n in [*range(4, 17), 56]}
    after = files(store, "features")
    assert all(after[folder] == names for folder, names in before.items())
    # The newest week has no later ones, so it is all that is written.
    merge(store, [line(order_item_id=5003, order_date=str(week(70)), product_id="A")], 2)
    store.refresh_features(2)
    assert store.read("features").where("delivery = 2").count() == 1
    # An earlier delivery that is followed again doesn't hide what came after it.
    store.refresh_features(1)
    assert same(rounded(store.features), rounded(features.feature_matrix(store.weekly)))


def test_features_follow_deliveries(spark, odd_dir, tmp_path):
    for name in ("order_lines", "order_line_batch"):
        matrix = jobs.incremental_features_job(spark, str(tmp_path), readers.table_path(odd_dir, name))
    store = DemandStore(spark, str(tmp_path))
    assert matrix.count() and same(rounded(matrix), rounded(features.feature_matrix(store.weekly)))


def test_the_matrix_is_moved_once_to_be_read_and_once_to_be_refreshed(spark, tmp_path, monkeypatch):
    store, plans = DemandStore(spark, str(tmp_path)), {}
    merge(store, [line(order_item_id=1), line(order_item_id=2, order_date="2023-03-13")], 0)
    replace = store._replace
    monkeypatch.setattr(store, "_replace", lambda name, rows, *by: (plans.update({name: rows}), replace(name, rows, *by)))
    store.refresh_features(0)
    text = lambda rows: rows._jdf.queryExecution().executedPlan().toString()
    # Weekly demand and the list of its changed series meet by hash, and no window ranks versions before their shuffle.
    assert "ShuffledHashJoin" in text(plans["features"]) and "SortMergeJoin" not in text(plans["features"])
    assert text(plans["features"]).count("Scan parquet") == 2
    assert "WindowGroupLimit" not in text(store.features) and text(store.features).count("Exchange") == 1


def test_a_row_names_the_last_delivery_that_changed_it(spark, tmp_path):
    store = DemandStore(spark, str(tmp_path))
    merge(store, [line(order_item_id=1, order_date="2023-01-02"), line(order_item_id=2, order_date="2023-01-09"),
                  line(order_item_id=3, order_date="2023-01-02", product_id="B", product_name=None)], 0)
    # A late line of one week, and a name for B, whose only line came before.
    merge(store, [line(order_item_id=4, order_date="2023-01-10"), line(order_item_id=5, order_date=None, product_id="B")], 1)
    changed = {(r.product_id == "B", r.week_start.day): r.delivery for r in store.read("weekly").collect()}
    assert changed == {(False, 2): 0, (False, 9): 1, (True, 2): 1}
