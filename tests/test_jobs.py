"""Load, reload, restart and feature jobs: row counts, reruns and checked inputs."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from restock.plans import jobs
from restock.plans.tables import DemandTables
from restock.sources import readers, storage


def counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def loaded(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="load-")
    return out, counts(jobs.demand_tables_job(spark, readers.table_path(odd_dir, "order_lines"), out))


def test_load_counts_match_tables(spark, odd_dir, loaded):
    out, got = loaded
    t = DemandTables(spark, odd_dir)
    assert got["raw_orders"] == t.raw_lines.count()
    assert got["fact_order_lines"] == t.fact.count()
    assert got["fact_order_lines"] <= t.raw_lines.select("order_item_id").distinct().count()
    assert got["agg_weekly_demand"] == t.weekly.count()
    assert got["dim_products"] == t.products.count()
    assert same(spark.read.parquet(f"{out}/agg_weekly_demand"), t.weekly)


def test_weekly_output_is_sorted_by_key(spark, loaded):
    out, _ = loaded
    keys = [(r.week_start, r.product_id, r.region)
            for r in spark.read.parquet(f"{out}/agg_weekly_demand").select(*jobs.WEEKLY_KEYS).collect()]
    assert keys == sorted(keys)


def test_rerun_reuses_finished_stages(spark, odd_dir, loaded):
    out, first = loaded
    before = {f: os.path.getmtime(os.path.join(out, "fact_order_lines", f))
              for f in os.listdir(os.path.join(out, "fact_order_lines"))}
    again = counts(jobs.demand_tables_job(spark, readers.table_path(odd_dir, "order_lines"), out))
    after = {f: os.path.getmtime(os.path.join(out, "fact_order_lines", f))
             for f in os.listdir(os.path.join(out, "fact_order_lines"))}
    assert again == first and before == after


def test_stopped_run_restarts_to_the_same_tables(spark, odd_dir, loaded):
    out, first = loaded
    fresh = tempfile.mkdtemp(prefix="restart-")
    lines = readers.table_path(odd_dir, "order_lines")
    with pytest.raises(jobs.StopRequested):
        jobs.demand_tables_job(spark, lines, fresh, stop_after="dim_geography")
    assert not storage.is_complete(spark, f"{fresh}/fact_order_lines")
    assert counts(jobs.demand_tables_job(spark, lines, fresh)) == first
    for name in jobs.LOAD_STAGES:
        assert same(spark.read.parquet(f"{fresh}/{name}"), spark.read.parquet(f"{out}/{name}"))


def test_feature_job_checks_columns(spark, loaded):
    out, _ = loaded
    broken = tempfile.mkdtemp(prefix="broken-") + "/weekly"
    spark.read.parquet(f"{out}/agg_weekly_demand").drop("total_quantity").write.parquet(broken)
    with pytest.raises(jobs.MissingColumnsError):
        jobs.feature_build_job(spark, broken, tempfile.mkdtemp(prefix="f-") + "/m")
    matrix = jobs.feature_build_job(spark, f"{out}/agg_weekly_demand", tempfile.mkdtemp(prefix="f-") + "/m")
    assert len(matrix.columns) == 41


def test_scan_requires_every_column(spark, odd_dir):
    path = tempfile.mkdtemp(prefix="lines-") + "/lines"
    spark.read.parquet(readers.table_path(odd_dir, "order_lines")).drop("loaded_at").write.parquet(path)
    with pytest.raises(readers.MissingColumnsError):
        readers.scan_order_lines(spark, path)


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    from restock.operators import cleaning, demand

    lines = DemandTables(spark, odd_dir).lines
    shuffled = lines.repartition(13, F.rand(7))
    a = demand.weekly_demand(cleaning.fact_order_lines(lines), cleaning.dim_products(lines))
    b = demand.weekly_demand(cleaning.fact_order_lines(shuffled), cleaning.dim_products(shuffled))
    assert same(a, b)


def test_totals_reconcile(spark, odd_dir):
    t = DemandTables(spark, odd_dir)
    joined = t.fact.join(t.products.select("product_id"), "product_id")
    f = joined.agg(F.sum("quantity"), F.sum("line_total"), F.sum("line_profit")).first()
    w = t.weekly.agg(F.sum("total_quantity"), F.sum("total_revenue"), F.sum("total_profit")).first()
    m = t.monthly.agg(F.sum("total_quantity"), F.sum("total_revenue"), F.sum("total_profit")).first()
    assert tuple(f) == tuple(w) == tuple(m)
