"""Every query as a function of (spark, data_dir).

``data_dir`` holds the input tables as ``<name>.parquet``: order_lines,
order_line_batch, product_catalog, holiday_dates and item_weeks. Every function works over
the whole tables. Single-branch queries return a lazy DataFrame; runs that read
weekly demand from many branches checkpoint it first, model queries fit their
model when called, and job functions run their job (writing under a fresh
folder of the session's work root) and return what it reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from restock.operators import (
    additive,
    analysis,
    baselines,
    boosting,
    cleaning,
    demand,
    evaluation,
    features,
    impact,
    inventory,
    reports,
    smoothing,
    splits,
    stock,
    walk_forward,
)
from restock.plans.tables import DemandTables
from restock.sources import readers


def scan_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.scan_order_lines(spark, readers.table_path(data_dir, "order_lines"))


def order_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.order_calendar(DemandTables(spark, data_dir).lines)


def valid_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.valid_order_lines(DemandTables(spark, data_dir).lines)


def dedupe_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedupe_order_lines(cleaning.valid_order_lines(DemandTables(spark, data_dir).lines))


def fact_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return DemandTables(spark, data_dir).fact


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return DemandTables(spark, data_dir).products


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    return DemandTables(spark, data_dir).geography


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.dataset_profile(DemandTables(spark, data_dir).lines)


def weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return DemandTables(spark, data_dir).weekly


def monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return DemandTables(spark, data_dir).monthly


def series_demand_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.series_demand_stats(DemandTables(spark, data_dir).weekly)


def eligible_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.eligible_series(DemandTables(spark, data_dir).weekly)


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = DemandTables(spark, data_dir)
    return analysis.top_products_by_revenue(t.fact, t.products)


def revenue_by_region_category(spark: SparkSession, data_dir: str) -> DataFrame:
    t = DemandTables(spark, data_dir)
    return analysis.revenue_by_region_category(t.fact, t.products)


def demand_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.demand_volatility(DemandTables(spark, data_dir).weekly)


def late_delivery_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.late_delivery_rates(DemandTables(spark, data_dir).fact)


def segment_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    t = DemandTables(spark, data_dir)
    return analysis.segment_margins(t.fact, t.products)


def revenue_mom(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.revenue_mom(DemandTables(spark, data_dir).monthly)


def rolling_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.rolling_category_demand(DemandTables(spark, data_dir).weekly)


def discount_bucket_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.discount_bucket_margins(DemandTables(spark, data_dir).fact)


def top_products_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.top_products_by_volume(DemandTables(spark, data_dir).weekly)


def analysis_query_by_label(spark: SparkSession, data_dir: str, label: str = analysis.QUERY_LABELS[0]) -> DataFrame:
    """Run the business query named by ``label`` (the first one by default); an unknown label has no rows."""
    result = analysis.analysis_query_by_label(DemandTables(spark, data_dir).as_dict(), label)
    return spark.createDataFrame([], StructType([])) if result is None else result


def _standins(spark: SparkSession, data_dir: str):
    from restock.plans.standins import StandinRun

    return StandinRun(DemandTables(spark, data_dir))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_group(DemandTables(spark, data_dir).weekly, "lag_features")


def rolling_mean_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_group(DemandTables(spark, data_dir).weekly, "rolling_mean_features")


def rolling_std_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_group(DemandTables(spark, data_dir).weekly, "rolling_std_features")


def rolling_extrema_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_group(DemandTables(spark, data_dir).weekly, "rolling_extrema_features")


def trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_group(DemandTables(spark, data_dir).weekly, "trend_slope")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_group(DemandTables(spark, data_dir).weekly, "calendar_features")


def fourier_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_group(DemandTables(spark, data_dir).weekly, "fourier_features")


def signal_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_group(DemandTables(spark, data_dir).weekly, "signal_flags")


def yoy_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_group(DemandTables(spark, data_dir).weekly, "yoy_features")


def demand_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_group(DemandTables(spark, data_dir).weekly, "demand_momentum")


def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.encode_categoricals(DemandTables(spark, data_dir).materialized().weekly)


def model_ready_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.model_ready_rows(features.add_features(DemandTables(spark, data_dir).weekly))


def series_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.series_holdout_split(DemandTables(spark, data_dir).weekly)


def global_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = features.model_ready_rows(features.add_features(DemandTables(spark, data_dir).materialized().weekly))
    return splits.global_time_split(rows)


def naive_one_step(spark: SparkSession, data_dir: str) -> DataFrame:
    return baselines.naive_one_step(DemandTables(spark, data_dir).weekly)


def naive_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return baselines.naive_holdout(DemandTables(spark, data_dir).weekly)


def short_series_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    return baselines.short_series_fallback(DemandTables(spark, data_dir).weekly)


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _standins(spark, data_dir).metrics


def pooled_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _standins(spark, data_dir).pooled


def series_residual_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _standins(spark, data_dir)
    return evaluation.series_residual_stats(run.forecasts, run.improved)


def union_model_results(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _standins(spark, data_dir)
    return evaluation.union_model_results(run.metrics, run.pooled)


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _standins(spark, data_dir).summary


def model_category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.model_category_breakdown(_standins(spark, data_dir).metrics)


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.best_model(_standins(spark, data_dir).summary)


def policy_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _standins(spark, data_dir).policy_inputs


def inventory_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    return _standins(spark, data_dir).policies


def policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return _standins(spark, data_dir).comparison


def policy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.policy_summary(_standins(spark, data_dir).policies)


def stockout_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.stockout_probability(_standins(spark, data_dir).policies)


def impact_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return _standins(spark, data_dir).impact


def impact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _standins(spark, data_dir).impact_summary


def savings_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    return impact.savings_waterfall(_standins(spark, data_dir).impact_summary)


def top_safety_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _standins(spark, data_dir)
    # Weekly demand is saved and names every product, so the order lines aren't read again.
    return reports.top_safety_stock(run.comparison, run.t.weekly.select("product_id", "product_name").distinct())


def view_forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    return _standins(spark, data_dir).forecast_view


def view_cost_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return _standins(spark, data_dir).heatmap


def view_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _standins(spark, data_dir)
    return reports.view_kpis(run.impact_summary, run.summary)


def view_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.view_model_accuracy(_standins(spark, data_dir).summary)


def category_demand_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_demand_pivot(DemandTables(spark, data_dir).weekly)


def top_product_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _standins(spark, data_dir)
    return reports.top_product_forecasts(run.forecast_view, run.top_products(6))


def overstock_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.overstock_pivot(_standins(spark, data_dir).heatmap)


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.seasonal_profile(DemandTables(spark, data_dir).weekly)


def _models(spark: SparkSession, data_dir: str):
    from restock.plans.models import ModelRun

    return ModelRun(DemandTables(spark, data_dir))


def holt_winters_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return smoothing.holt_winters_forecast(DemandTables(spark, data_dir).materialized().weekly)


def holt_linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return smoothing.holt_linear_forecast(DemandTables(spark, data_dir).weekly)


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).baseline_metrics


def gbt_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).trees


def gbt_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return boosting.gbt_feature_importance(_models(spark, data_dir).tree_fit, spark)


def gbt_recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _models(spark, data_dir)
    return boosting.gbt_recursive_forecast(run.tree_fit, run.t.weekly)


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return additive.holiday_calendar(DemandTables(spark, data_dir).holidays)


def additive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _models(spark, data_dir)
    return run.additive_for(run.t.weekly)


def additive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).additive_metrics


def _run_dir(spark: SparkSession, name: str) -> str:
    from restock.sources.storage import new_run_dir

    return new_run_dir(spark, name)


def load_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fact of order_lines merged with the fact of order_line_batch."""
    from restock.plans import jobs

    stored = DemandTables(spark, data_dir)
    batch = DemandTables(spark, data_dir, "order_line_batch")
    return jobs.load_insert_if_absent(stored.fact, batch.fact, "order_item_id")


def load_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored weekly demand with the rows recomputed over the merged fact, written anew."""
    from restock.plans import jobs
    from restock.sources.storage import ensure_checkpoint_dir, write_parquet

    ensure_checkpoint_dir(spark)
    stored = DemandTables(spark, data_dir)
    batch = DemandTables(spark, data_dir, "order_line_batch")
    merged_fact = jobs.load_insert_if_absent(stored.fact, batch.fact, "order_item_id")
    merged_products = jobs.load_insert_if_absent(stored.products, batch.products, "product_id")
    # The merge reads it twice: for the keys it replaces and for the rows.
    recomputed = demand.weekly_demand(merged_fact, merged_products).checkpoint()
    out = _run_dir(spark, "weekly-upsert")
    write_parquet(jobs.load_upsert(stored.weekly, recomputed, jobs.WEEKLY_KEYS), out, jobs.WEEKLY_KEYS)
    return spark.read.parquet(out)


def demand_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from restock.plans import jobs

    return jobs.demand_tables_job(spark, readers.table_path(data_dir, "order_lines"), _run_dir(spark, "load"))


def incremental_reload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table sizes after order_line_batch has been merged into the store of order_lines."""
    from restock.plans import jobs

    store = _run_dir(spark, "store")
    jobs.incremental_reload_job(spark, store, readers.table_path(data_dir, "order_lines"))
    return jobs.incremental_reload_job(spark, store, readers.table_path(data_dir, "order_line_batch"))


def incremental_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature matrix after order_line_batch has followed order_lines into the store."""
    from restock.plans import jobs

    store = _run_dir(spark, "store")
    jobs.incremental_features_job(spark, store, readers.table_path(data_dir, "order_lines"))
    return jobs.incremental_features_job(spark, store, readers.table_path(data_dir, "order_line_batch"))


def feature_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from restock.plans import jobs

    load = _run_dir(spark, "load")
    jobs.demand_tables_job(spark, readers.table_path(data_dir, "order_lines"), load)
    return jobs.feature_build_job(spark, f"{load}/agg_weekly_demand", _run_dir(spark, "features"))


def naive_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from restock.plans import jobs

    return jobs.naive_impact_job(spark, readers.table_path(data_dir, "order_lines"),
                                 readers.table_path(data_dir, "product_catalog"), _run_dir(spark, "naive-impact"))


def model_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from restock.plans import planning

    return planning.model_comparison_job(spark, data_dir, _run_dir(spark, "models"))[1]


def planning_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from restock.plans import planning

    return planning.planning_run_job(spark, data_dir, _run_dir(spark, "planning"))["view_kpis"]


def dashboard_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from restock.plans import planning

    return planning.planning_run_job(spark, data_dir, _run_dir(spark, "planning"))["dashboard_manifest"]


def additive_interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each series' test weeks inside the additive model's 95% interval."""
    return evaluation.interval_coverage(_models(spark, data_dir).additive_all)


def order_line_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from restock.plans import jobs

    return jobs.order_line_audit_job(spark, readers.table_path(data_dir, "order_lines"), _run_dir(spark, "audit"))


def stock_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to reorder now, and the yearly risk cost of the stock on hand, per warehouse item."""
    weeks = readers.read_item_weeks(spark, readers.table_path(data_dir, "item_weeks"))
    return stock.stock_review(weeks, DemandTables(spark, data_dir).catalog)


def service_level_cost_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly cost of each service level per category, from order lines alone."""
    tables = DemandTables(spark, data_dir)
    return stock.service_level_costs(demand.series_demand_stats(tables.weekly), tables.products)


def walk_forward_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of naive and Holt-Winters forecasts by weeks ahead, from four origins per item."""
    weeks = readers.read_item_weeks(spark, readers.table_path(data_dir, "item_weeks"))
    return walk_forward.errors_by_step(walk_forward.walk_forward_forecasts(weeks))
