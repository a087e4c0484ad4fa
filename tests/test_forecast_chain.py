"""Features, splits, stand-in forecasts, metrics, policy, impact and reports against DuckDB oracle SQL."""

import pytest

from restock.operators import baselines, evaluation, features, impact, inventory, reports
from restock.plans import from_dir
from tests.compare import assert_same_rows

CASES = [(g, features.FEATURE_GROUP_SQL[g]) for g in features.FEATURE_GROUPS] + [
    ("model_ready_rows", features.MODEL_READY_ROWS_SQL),
    ("encode_categoricals", features.ENCODE_CATEGORICALS_SQL),
    ("series_holdout_split", baselines.SERIES_HOLDOUT_SPLIT_SQL),
    ("naive_one_step", baselines.NAIVE_ONE_STEP_SQL),
    ("naive_holdout", baselines.NAIVE_HOLDOUT_SQL),
    ("short_series_fallback", baselines.SHORT_SERIES_FALLBACK_SQL),
    ("forecast_metrics", evaluation.FORECAST_METRICS_SQL),
    ("pooled_metrics", evaluation.POOLED_METRICS_SQL),
    ("series_residual_stats", evaluation.SERIES_RESIDUAL_STATS_SQL),
    ("union_model_results", evaluation.UNION_MODEL_RESULTS_SQL),
    ("model_summary", evaluation.MODEL_SUMMARY_SQL),
    ("model_category_breakdown", evaluation.MODEL_CATEGORY_BREAKDOWN_SQL),
    ("best_model", evaluation.BEST_MODEL_SQL),
    ("policy_inputs", inventory.POLICY_INPUTS_SQL),
    ("inventory_policy", inventory.INVENTORY_POLICY_SQL),
    ("policy_comparison", inventory.POLICY_COMPARISON_SQL),
    ("policy_summary", inventory.POLICY_SUMMARY_SQL),
    ("stockout_probability", inventory.STOCKOUT_PROBABILITY_SQL),
    ("impact_by_series", impact.IMPACT_BY_SERIES_SQL),
    ("impact_summary", impact.IMPACT_SUMMARY_SQL),
    ("savings_waterfall", impact.SAVINGS_WATERFALL_SQL),
    ("view_forecast_vs_actual", reports.VIEW_FORECAST_VS_ACTUAL_SQL),
    ("view_cost_heatmap", reports.VIEW_COST_HEATMAP_SQL),
    ("view_model_accuracy", reports.VIEW_MODEL_ACCURACY_SQL),
    ("category_demand_pivot", reports.CATEGORY_DEMAND_PIVOT_SQL),
    ("top_product_forecasts", reports.TOP_PRODUCT_FORECASTS_SQL),
    ("overstock_pivot", reports.OVERSTOCK_PIVOT_SQL),
    ("seasonal_profile", reports.SEASONAL_PROFILE_SQL),
    ("top_safety_stock", reports.TOP_SAFETY_STOCK_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_oracle_sql_at_small_scale(spark, sf001_dir, duck_sf001, name, sql):
    result = getattr(from_dir, name)(spark, sf001_dir)
    assert_same_rows(result, duck_sf001.sql(sql), digits=5)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_oracle_sql_on_odd_rows(spark, odd_dir, duck_odd, name, sql):
    result = getattr(from_dir, name)(spark, odd_dir)
    assert_same_rows(result, duck_odd.sql(sql), digits=5)
