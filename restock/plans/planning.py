"""The whole planning run: load, features, four forecasters, policies, impact, extracts.

Holt-Winters is the baseline forecast and the boosted trees the improved one. Every
eligible series gets a stock policy from each of them that can forecast it. Savings compare
policies sized from errors one week ahead over the same weeks, so they are like for like. Each stage is written under the
run folder and read back, which cuts lineage and makes the run restartable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.config import DEFAULTS
from restock.operators import boosting, demand, evaluation, impact, inventory, reports
from restock.operators.baselines import HOLT_WINTERS
from restock.operators.evaluation import BOOSTED_TREES
from restock.plans import jobs
from restock.plans.models import ModelRun
from restock.plans.tables import DemandTables
from restock.sources import readers, storage


def _write(spark: SparkSession, out_dir: str, name: str, build) -> DataFrame:
    path = f"{out_dir}/{name}"
    if not storage.is_complete(spark, path):
        storage.write_parquet(build(), path)
    return spark.read.parquet(path)


def model_comparison_job(spark: SparkSession, data_dir: str, out_dir: str, weekly: DataFrame | None = None,
                         tree_params: boosting.TreeParams = boosting.TreeParams(),
                         train_frac: float = DEFAULTS.train_frac) -> tuple[ModelRun, DataFrame]:
    """Backtest all four forecasters on the same series and weeks, summarise their metrics, save all.

    ``comparison_coverage`` tells how many series some model could not forecast.
    Returns the model run (for its forecasts) and the saved per-model summary.
    """
    tables = DemandTables(spark, data_dir)
    if weekly is not None:
        tables.with_weekly(weekly)
    run = ModelRun(tables, tree_params, materialize=weekly is None, train_frac=train_frac)
    # The comparison and the stock policies both read these, so each series is fitted once.
    smoothed, trees = run.smoothed, run.trees
    run.smoothed = _write(spark, out_dir, "smoothed_forecasts", lambda: smoothed)
    run.trees = _write(spark, out_dir, "tree_forecasts", lambda: trees)
    metrics = _write(spark, out_dir, "model_metrics", lambda: run.all_metrics)
    _write(spark, out_dir, "comparison_coverage", lambda: evaluation.comparison_coverage(run.t.weekly, metrics))
    _write(spark, out_dir, "pooled_tree_metrics", lambda: run.tree_pooled)
    _write(spark, out_dir, "model_category_breakdown", lambda: evaluation.model_category_breakdown(metrics))
    summary = _write(spark, out_dir, "model_summary", lambda: evaluation.model_summary(metrics))
    return run, summary


def dashboard_export_job(spark: SparkSession, out_dir: str, weekly: DataFrame, tree_forecasts: DataFrame,
                         impact_detail: DataFrame, impact_totals: DataFrame, summary: DataFrame) -> DataFrame:
    """Write the four dashboard extracts and the weekly table; returns (extract, row_count)."""
    extracts = {
        "view_forecast_vs_actual": lambda: reports.view_forecast_vs_actual(weekly, tree_forecasts),
        "view_cost_heatmap": lambda: reports.view_cost_heatmap(impact_detail, weekly),
        "view_kpis": lambda: reports.view_kpis(impact_totals, summary),
        "view_model_accuracy": lambda: reports.view_model_accuracy(summary),
        "weekly_demand": lambda: weekly,
    }
    written = {name: _write(spark, f"{out_dir}/dashboard", name, build) for name, build in extracts.items()}
    return demand.table_row_counts(written).withColumnRenamed("table_name", "extract")


def planning_run_job(spark: SparkSession, data_dir: str, out_dir: str,
                     tree_params: boosting.TreeParams = boosting.TreeParams(),
                     train_frac: float = DEFAULTS.train_frac,
                     service_level: float = DEFAULTS.service_level) -> dict[str, DataFrame]:
    """Load and roll up, build features, compare models, size both policies, price them, export.

    ``train_frac`` is the share of history every model learns from; ``service_level`` is
    the chance of no stockout that safety stock is sized for. Use a new ``out_dir`` when
    either changes, since finished stages are reused as written.
    Returns the saved outputs by name; 'view_kpis' holds the headline answer.
    """
    lines_path = readers.table_path(data_dir, "order_lines")
    load_dir = f"{out_dir}/load"
    jobs.demand_tables_job(spark, lines_path, load_dir)
    weekly = spark.read.parquet(f"{load_dir}/agg_weekly_demand")
    feature_matrix = jobs.feature_build_job(spark, f"{load_dir}/agg_weekly_demand", f"{out_dir}/feature_matrix")
    run, summary = model_comparison_job(spark, data_dir, f"{out_dir}/models", weekly, tree_params, train_frac)
    metrics = spark.read.parquet(f"{out_dir}/models/model_metrics")
    catalog = run.t.catalog

    def sized(errors: DataFrame) -> DataFrame:
        return inventory.inventory_policy(
            inventory.policy_inputs(errors, demand.series_demand_stats(weekly), catalog), service_level)

    policies = _write(spark, out_dir, "inventory_policy", lambda: sized(run.stock_metrics))
    compared = metrics.where(F.col("model").isin(HOLT_WINTERS, BOOSTED_TREES))
    detail = _write(spark, out_dir, "impact_by_series",
                    lambda: impact.impact_by_series(sized(compared), catalog, HOLT_WINTERS, BOOSTED_TREES))
    totals = _write(spark, out_dir, "impact_summary",
                    lambda: impact.impact_summary(detail, HOLT_WINTERS, BOOSTED_TREES))
    manifest = dashboard_export_job(spark, out_dir, weekly, run.trees, detail, totals, summary)
    return {
        "feature_matrix": feature_matrix,
        "model_summary": summary,
        "inventory_policy": policies,
        "impact_by_series": detail,
        "impact_summary": totals,
        "dashboard_manifest": manifest,
        "view_kpis": spark.read.parquet(f"{out_dir}/dashboard/view_kpis"),
    }
