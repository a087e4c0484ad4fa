"""The planning chain driven by two exact stand-in forecasts.

'Naive' (last training value) is the baseline and 'Naive one-step' (previous
week) the improved forecast, both on the same per-series test rows. Being exact,
they let every downstream table, from metrics to dashboard extracts, be checked
value by value.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.operators import analysis, baselines, demand, evaluation, impact, inventory, reports
from restock.plans.tables import DemandTables


class StandinRun:
    """Lazy frames of one planning run on the stand-in forecasts."""

    baseline = baselines.NAIVE
    improved = baselines.NAIVE_ONE_STEP

    def __init__(self, tables: DemandTables, materialize: bool = True):
        self.t = tables.materialized() if materialize else tables

    @cached_property
    def forecasts(self) -> DataFrame:
        return baselines.standin_forecasts(self.t.weekly)

    @cached_property
    def improved_forecasts(self) -> DataFrame:
        return self.forecasts.where(F.col("model") == self.improved)

    @cached_property
    def categories(self) -> DataFrame:
        return evaluation.series_categories(self.t.weekly)

    @cached_property
    def metrics(self) -> DataFrame:
        return evaluation.forecast_metrics(self.forecasts, self.categories)

    @cached_property
    def pooled(self) -> DataFrame:
        return evaluation.pooled_metrics(self.forecasts)

    @cached_property
    def summary(self) -> DataFrame:
        return evaluation.model_summary(self.metrics)

    @cached_property
    def demand_stats(self) -> DataFrame:
        return demand.series_demand_stats(self.t.weekly)

    @cached_property
    def policy_inputs(self) -> DataFrame:
        return inventory.policy_inputs(self.metrics, self.demand_stats, self.t.catalog)

    @cached_property
    def policies(self) -> DataFrame:
        return inventory.inventory_policy(self.policy_inputs)

    @cached_property
    def comparison(self) -> DataFrame:
        return inventory.policy_comparison(self.policies, self.baseline, self.improved)

    @cached_property
    def impact(self) -> DataFrame:
        return impact.impact_by_series(self.policies, self.t.catalog, self.baseline, self.improved)

    @cached_property
    def impact_summary(self) -> DataFrame:
        return impact.impact_summary(self.impact, self.baseline, self.improved)

    @cached_property
    def forecast_view(self) -> DataFrame:
        return reports.view_forecast_vs_actual(self.t.weekly, self.improved_forecasts)

    @cached_property
    def heatmap(self) -> DataFrame:
        return reports.view_cost_heatmap(self.impact, self.t.weekly)

    def top_products(self, n: int) -> DataFrame:
        return analysis.top_products_by_volume(self.t.weekly, n)
