"""End-to-end jobs: written detail reconciles with returned totals; the planning run is coherent."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from restock.operators import inventory
from restock.operators.baselines import HOLT_WINTERS
from restock.operators.evaluation import BOOSTED_TREES
from restock.plans import jobs, planning
from restock.plans.tables import DemandTables
from restock.sources import readers


def test_naive_impact_detail_sums_to_summary(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="impact-")
    summary = jobs.naive_impact_job(spark, readers.table_path(odd_dir, "order_lines"),
                                    readers.table_path(odd_dir, "product_catalog"), out).first()
    detail = spark.read.parquet(f"{out}/impact_by_series")
    sums = detail.agg(F.sum("total_cost_baseline").alias("b"), F.sum("total_cost_improved").alias("i")).first()
    assert summary.total_cost_baseline == pytest.approx(round(sums.b), abs=1)
    assert summary.total_cost_improved == pytest.approx(round(sums.i), abs=1)
    for stage in ("weekly_demand", "forecast_metrics", "model_summary", "inventory_policy"):
        assert spark.read.parquet(f"{out}/{stage}").count() > 0


def test_planning_run_outputs(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="plan-")
    result = planning.planning_run_job(spark, odd_dir, out, service_level=0.99)
    models = {r.model for r in result["model_summary"].collect()}
    assert {"Naive", HOLT_WINTERS, BOOSTED_TREES, "Additive model"} <= models
    kpis = {r.kpi: r.value for r in result["view_kpis"].collect()}
    assert {"Total Annual Savings", "MAPE Improvement vs Naive", "MAPE Improvement vs Holt-Winters"} <= set(kpis)
    totals = result["impact_summary"].first()
    assert (totals.model_baseline, totals.model_improved) == (HOLT_WINTERS, BOOSTED_TREES)
    assert kpis["Total Annual Savings"] == totals.total_annual_savings
    manifest = {r.extract: r.row_count for r in result["dashboard_manifest"].collect()}
    assert set(manifest) == {"view_forecast_vs_actual", "view_cost_heatmap", "view_kpis", "view_model_accuracy",
                             "weekly_demand"}
    assert manifest["view_forecast_vs_actual"] == manifest["weekly_demand"]
    assert len(result["feature_matrix"].columns) == 41
    # The stricter service level asked for holds more safety stock than the default on the same errors.
    stock = F.sum("safety_stock_units")
    default = inventory.inventory_policy(result["inventory_policy"])
    assert result["inventory_policy"].agg(stock).first()[0] > default.agg(stock).first()[0]
    # Every series with enough weeks has a policy, also where some model can't forecast it.
    keys = ["product_id", "region"]
    eligible = spark.read.parquet(f"{out}/load/agg_weekly_demand").groupBy(*keys).count().where("count >= 20").select(*keys)
    planned = result["inventory_policy"].where(F.col("model") == HOLT_WINTERS).select(*keys)
    assert sorted(planned.collect()) == sorted(eligible.collect())
    assert planned.count() > result["impact_by_series"].count()
    again = planning.planning_run_job(spark, odd_dir, out, service_level=0.99)
    assert again["impact_summary"].first() == totals


def test_catalog_defaults_to_the_product_dimension(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="no-catalog-")
    os.symlink(readers.table_path(odd_dir, "order_lines"), readers.table_path(folder, "order_lines"))
    tables = DemandTables(spark, folder)
    prices = ["product_id", "unit_price", "unit_cost"]
    assert sorted(tables.catalog.select(*prices).collect()) == sorted(tables.products.select(*prices).collect())
    assert tables.catalog.count() > 0
