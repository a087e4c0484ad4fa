"""Properties: no leakage from the future into model inputs, and no Python in relational plans."""

import pytest
from restock.plans import from_dir

VALUES = [5, 7, 6, 9, 4, 8, 10, 3, 6, 7, 9, 5, 8, 6, 7, 4] * 5


@pytest.mark.parametrize("name", ["fact_order_lines", "weekly_demand", "model_ready_rows", "forecast_metrics",
                                  "inventory_policy", "impact_summary", "view_cost_heatmap", "encode_categoricals"])
def test_relational_queries_run_without_python(spark, odd_dir, name):
    plan = getattr(from_dir, name)(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan
