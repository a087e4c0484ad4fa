"""Report grids, date texts and model fits on small hand-made rows."""

import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from restock.functions.columns import parse_date_text
from restock.operators import reports, smoothing
from restock.operators.demand import SERIES_KEYS, eligible_series
from restock.operators.smoothing import holt_winters_path
from restock.plans import from_dir
from restock.plans.models import ModelRun
from restock.plans.tables import DemandTables


def test_demand_grid_keeps_spellings_apart(spark):
    weeks = [datetime.date(2024, 1, 1), datetime.date(2024, 1, 8)]
    rows = [(weeks[0], "Electronics", 5), (weeks[0], "electronics", 2), (weeks[1], "Electronics", 1), (weeks[1], "Electronics", 3)]
    grid = reports.category_demand_pivot(spark.createDataFrame(rows, "week_start date, category string, total_quantity long"))
    assert sorted(map(tuple, grid.collect())) == [
        (weeks[0], "Electronics", 5), (weeks[0], "electronics", 2), (weeks[1], "Electronics", 4), (weeks[1], "electronics", 0)]


def test_overstock_grid_tells_unknown_from_missing(spark):
    rows = [("A", "North", 2000.0), ("A", "South", None), ("B", "North", 500.0)]
    heatmap = spark.createDataFrame(rows, "category string, region string, total_overstock_cost_baseline double")
    assert {(r.category, r.region): r.overstock_k for r in reports.overstock_pivot(heatmap).collect()} == {
        ("A", "North"): 2.0, ("A", "South"): None, ("B", "North"): 0.5, ("B", "South"): 0.0}


def test_seasonal_smoothing_continues_a_steep_trend():
    weeks = np.arange(52 * 3 + 20)
    demand = 100 + 2.0 * weeks + 30 * np.sin(2 * np.pi * weeks / 52)
    path = holt_winters_path(demand[: 52 * 3], 52, 20)
    assert np.abs(path - demand[52 * 3 :]).max() < 0.01


def test_additive_model_forecasts_every_eligible_series(spark, sf001_dir):
    run = ModelRun(DemandTables(spark, sf001_dir))
    eligible = {tuple(r) for r in eligible_series(run.t.weekly).select(*SERIES_KEYS).distinct().collect()}
    assert {tuple(r) for r in run.additive_all.select(*SERIES_KEYS).distinct().collect()} == eligible


def test_dates_may_only_be_followed_by_a_time_of_day(spark):
    texts = ["2024-01-05", "2024-01-05 10:11:12", "2024-01-05T10:11", "2024-01-05 junk", "2024-01-05 ", "2023-02-30", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    parsed = [r.d for r in rows.select("i", parse_date_text(F.col("t")).alias("d")).orderBy("i").collect()]
    assert parsed == [datetime.date(2024, 1, 5)] * 3 + [None] * 4


def test_unknown_query_label_has_no_rows(spark, sf001_dir):
    assert from_dir.analysis_query_by_label(spark, sf001_dir, "q99").count() == 0


def test_fitted_smoothing_is_never_worse_than_its_start(monkeypatch):
    rng, gains, refine = np.random.default_rng(8), [], smoothing.refine

    def watched(residuals, start, weights):
        fitted = refine(residuals, start, weights)
        before, after = (residuals(np.array([start, fitted])) ** 2).sum(axis=0)
        assert after <= before and (fitted[:weights] >= 0).all() and (fitted[:weights] <= 1).all()
        gains.append(1 - after / max(before, 1e-9))
        return fitted

    monkeypatch.setattr(smoothing, "refine", watched)
    weeks = np.arange(120)
    for noise in (0, 1, 10, 100):
        for demand in (weeks * 0.0, 50 + weeks * 1.0, 40 + 30 * np.sin(2 * np.pi * weeks / 52)):
            demand = np.maximum(np.round(demand + rng.normal(0, noise, len(weeks))), 0)
            smoothing.holt_winters_path(demand, 52, 8)
            smoothing.holt_linear_path(demand, 8)
    assert len(gains) == 24 and np.median(gains) > 0.01


def test_fits_of_all_origins_pass_over_the_rows_together():
    # Made up for the test: growth, a season and noise.
    t, passes = np.arange(160), []
    y = 50 + 0.2 * t + 10 * np.sin(2 * np.pi * t / 52) + np.random.default_rng(3).normal(0, 3, len(t))

    class Counted(np.ndarray):
        def mean(self, *args, **kwargs):
            passes.append(len(self))
            return np.asarray(self).mean(*args, **kwargs)

    origins = [112, 124, 136, 148]
    together = smoothing.holt_winters_paths(y.view(Counted), 52, origins, 12)
    assert passes == [52, 52]
    for path, origin in zip(together, origins):
        assert np.allclose(path, smoothing.holt_winters_path(y[:origin], 52, 12))
