"""Recovery tests: planted trends, seasons and holiday effects must be found."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import DataFrame

from restock.operators import baselines, evaluation, smoothing
from tests.rows import weekly_series

WEEKS = 208


def seasonal(t, noise, rng, holiday=None):
    base = 100 + 0.2 * t + 20 * math.sin(2 * math.pi * t / 52)
    return max(0, round(base + (holiday or 0) + rng.normal(0, noise)))


def metric_of(spark, forecasts, weekly):
    return evaluation.forecast_metrics(forecasts, evaluation.series_categories(weekly)).first().mape


def test_holt_winters_beats_naive_on_a_season(spark):
    rng = np.random.default_rng(1)
    weekly = weekly_series(spark, [seasonal(t, 3, rng) for t in range(WEEKS)])
    hw = smoothing.holt_winters_forecast(weekly)
    assert {r.method for r in hw.select("method").distinct().collect()} == {"seasonal"}
    assert metric_of(spark, hw, weekly) < 0.8 * metric_of(spark, baselines.naive_holdout(weekly), weekly)


def test_smoothing_keeps_constant_and_line(spark):
    flat = smoothing.holt_winters_forecast(weekly_series(spark, [50] * WEEKS))
    assert all(r.forecast == pytest.approx(50.0, abs=1e-6) for r in flat.collect())
    line = weekly_series(spark, [10 + 2 * t for t in range(100)])
    trend = smoothing.holt_linear_forecast(line).orderBy("week_start").collect()
    assert [r.forecast for r in trend] == pytest.approx([r.actual for r in trend], abs=1e-6)
