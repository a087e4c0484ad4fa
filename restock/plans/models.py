"""The four forecasters over one set of weekly demand, and their comparison.

Naive and Holt-Winters run per series on the per-series split; the boosted trees
are one global model on a global cutoff week; the additive model runs per series,
and its backtest of its own reports the top products by units. The comparison scores
all four one week ahead, on the series and weeks that every model covers.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.config import DEFAULTS
from restock.operators import additive, analysis, baselines, boosting, evaluation, smoothing
from restock.plans.tables import DemandTables


class ModelRun:
    """Lazy frames of a full model comparison; the tree model is fitted on first use."""

    def __init__(self, tables: DemandTables, tree_params: boosting.TreeParams = boosting.TreeParams(),
                 top_products: int = 20, materialize: bool = True, train_frac: float = DEFAULTS.train_frac):
        self.t = tables.materialized() if materialize else tables
        self.tree_params = tree_params
        self.top_n = top_products
        self.train_frac = train_frac

    @cached_property
    def categories(self) -> DataFrame:
        return evaluation.series_categories(self.t.weekly)

    @cached_property
    def naive(self) -> DataFrame:
        return baselines.naive_holdout(self.t.weekly, train_frac=self.train_frac).withColumn("method", F.lit("naive"))

    @cached_property
    def holt_winters(self) -> DataFrame:
        return smoothing.holt_winters_forecast(self.t.weekly, train_frac=self.train_frac)

    @cached_property
    def baseline_metrics(self) -> DataFrame:
        both = self.naive.unionByName(self.holt_winters)
        return evaluation.forecast_metrics(both, self.categories, extra=("method",))

    @cached_property
    def tree_fit(self) -> boosting.TreeFit:
        rows = boosting.model_rows(boosting.model_inputs(self.t.weekly))
        return boosting.fit_global_model(rows, self.train_frac, params=self.tree_params)

    @cached_property
    def trees(self) -> DataFrame:
        return boosting.gbt_forecast(self.tree_fit)

    @cached_property
    def tree_metrics(self) -> DataFrame:
        return evaluation.forecast_metrics(self.trees, self.categories)

    @cached_property
    def tree_pooled(self) -> DataFrame:
        return evaluation.pooled_metrics(self.trees)

    @cached_property
    def holiday_weeks(self) -> DataFrame:
        return additive.holiday_calendar(self.t.holidays)

    def additive_for(self, weekly: DataFrame) -> DataFrame:
        return additive.additive_forecast(additive.additive_inputs(weekly, self.holiday_weeks,
                                                                   train_frac=self.train_frac))

    @cached_property
    def additive_all(self) -> DataFrame:
        return self.additive_for(self.t.weekly)

    @cached_property
    def additive_top(self) -> DataFrame:
        top = analysis.top_products_by_volume(self.t.weekly, self.top_n).select("product_id")
        return self.additive_for(self.t.weekly.join(top, "product_id", "left_semi"))

    @cached_property
    def additive_metrics(self) -> DataFrame:
        """Metric rows of the top products alone."""
        return evaluation.forecast_metrics(self.additive_top, self.categories)

    @cached_property
    def smoothed(self) -> DataFrame:
        """Holt-Winters one week ahead, for the series long enough to smooth."""
        return smoothing.holt_winters_one_step(self.t.weekly, train_frac=self.train_frac)

    @cached_property
    def stock_metrics(self) -> DataFrame:
        """Metric rows that stock is sized from: each model on all series and weeks it can forecast.

        Series too short to smooth take Holt-Winters' flat fallback.
        """
        flat = baselines.short_series_fallback(self.t.weekly, train_frac=self.train_frac)
        forecasts = evaluation.union_model_results(self.smoothed, flat, self.trees)
        return evaluation.forecast_metrics(forecasts, self.categories)

    @cached_property
    def compared(self) -> DataFrame:
        """Every model's forecasts of the same series and weeks, each made one week ahead.

        The additive model's forecasts depend on the calendar alone, so they are the same
        at any horizon.
        """
        naive = baselines.standin_forecasts(self.t.weekly, train_frac=self.train_frac).where(
            F.col("model") == baselines.NAIVE_ONE_STEP).withColumn("model", F.lit(baselines.NAIVE))
        return evaluation.shared_weeks(naive, self.smoothed, self.trees, self.additive_all)

    @cached_property
    def all_metrics(self) -> DataFrame:
        """Per-series metric rows of every model, all scored on the same weeks."""
        return evaluation.forecast_metrics(self.compared, self.categories)

    @cached_property
    def summary(self) -> DataFrame:
        return evaluation.model_summary(self.all_metrics)

    @cached_property
    def breakdown(self) -> DataFrame:
        return evaluation.model_category_breakdown(self.all_metrics)
