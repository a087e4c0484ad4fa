"""Walk-forward backtest: how forecast errors grow with each week ahead.

Every long enough series is forecast from several origins, each time from the rows known
by then, and all models are scored on the same weeks. A series is one group of a grouped
map and holds one row per week, whatever the data size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.operators.baselines import HOLT_WINTERS, NAIVE
from restock.operators.demand import spread_series
from restock.operators.smoothing import holt_winters_paths

SEASON = 52
HORIZON = 12
ORIGINS = 4


def walk_forward_forecasts(weeks: DataFrame, key: str = "item_id", target: str = "total_quantity") -> DataFrame:
    """(step, actual, model, forecast) of every series whose first origin knows two seasons.

    The last origin lies HORIZON rows before the end of the series, each earlier one
    HORIZON rows before the next.
    """
    def forecasts(series: pd.DataFrame) -> pd.DataFrame:
        y = series.sort_values("week_start")["y"].to_numpy(float)
        origins = [len(y) - HORIZON * back for back in range(ORIGINS, 0, -1)]
        if origins[0] < 2 * SEASON:
            return pd.DataFrame({"step": [], "actual": [], "naive": [], "smoothed": []})
        return pd.DataFrame({
            "step": np.tile(np.arange(1, HORIZON + 1), ORIGINS),
            "actual": y[origins[0]:],
            "naive": np.repeat(y[np.array(origins) - 1], HORIZON),
            "smoothed": np.maximum(np.concatenate(holt_winters_paths(y, SEASON, origins, HORIZON)), 0.0),
        })

    rows = weeks.select(key, "week_start", F.col(target).alias("y"))
    scored = spread_series(rows, [key]).groupBy(key).applyInPandas(
        forecasts, "step int, actual double, naive double, smoothed double")
    models = {NAIVE: "naive", HOLT_WINTERS: "smoothed"}
    return scored.select("step", "actual", F.inline(F.array(*[
        F.struct(F.lit(model).alias("model"), F.col(column).alias("forecast")) for model, column in models.items()])))


def errors_by_step(forecasts: DataFrame) -> DataFrame:
    """(model, step, forecasts, mape, rmse): errors pooled over all series and origins."""
    error = F.col("actual") - F.col("forecast")
    return forecasts.groupBy("model", "step").agg(
        F.count("*").alias("forecasts"),
        (100.0 * F.avg(F.when(F.col("actual") > 0, F.abs(error) / F.col("actual")))).alias("mape"),
        F.sqrt(F.avg(error * error)).alias("rmse"))
