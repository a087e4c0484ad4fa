"""Naive forecasts, expressed as window functions over each series.

The forecasts come out as long tables (keys, week_start, model, step, train_size,
actual, forecast); every evaluation and policy operator reads that shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from restock.operators.demand import SERIES_KEYS
from restock.operators.splits import train_size_expr, with_positions

NAIVE = "Naive"
NAIVE_ONE_STEP = "Naive one-step"
HOLT_WINTERS = "Holt-Winters"

FORECAST_COLUMNS = ("product_id", "region", "week_start", "model", "step", "train_size", "actual", "forecast")


def naive_one_step(weekly: DataFrame, target: str = "total_quantity", keys=SERIES_KEYS) -> DataFrame:
    """Each row predicted by the previous row of its series (NULL for the first)."""
    w = Window.partitionBy(*keys).orderBy("week_start")
    return weekly.select(
        *keys,
        "week_start",
        F.col(target).cast(LongType()).alias("actual"),
        F.lag(target).over(w).cast(DoubleType()).alias("forecast"),
    )


def _holdout_frame(weekly: DataFrame, min_weeks: int, train_frac: float, min_train: int,
                   target: str, keys, max_weeks: int | None = None) -> DataFrame:
    """Eligible series with row_no, train_size, step and the value at the last training row."""
    pos = with_positions(weekly, keys).where(F.col("_n") >= min_weeks)
    if max_weeks is not None:
        pos = pos.where(F.col("_n") < max_weeks)
    pos = pos.withColumn("train_size", train_size_expr(F.col("_n"), train_frac, min_train))
    whole = Window.partitionBy(*keys)
    last_train = F.max(F.when(F.col("row_no") == F.col("train_size"), F.col(target))).over(whole)
    prev = F.lag(target).over(Window.partitionBy(*keys).orderBy("week_start"))
    return pos.withColumns(
        {
            "_last_train": last_train.cast(DoubleType()),
            "_prev": prev.cast(DoubleType()),
            "step": (F.col("row_no") - F.col("train_size")).cast(IntegerType()),
            "actual": F.col(target).cast(LongType()),
        }
    ).where(F.col("row_no") > F.col("train_size"))


def naive_holdout(weekly: DataFrame, min_weeks: int = 20, train_frac: float = 0.75, min_train: int = 4,
                  target: str = "total_quantity", keys=SERIES_KEYS) -> DataFrame:
    """The last training value repeated over each eligible series' test span."""
    t = _holdout_frame(weekly, min_weeks, train_frac, min_train, target, keys)
    return t.select(*keys, "week_start", F.lit(NAIVE).alias("model"), "step", "train_size", "actual",
                    F.col("_last_train").alias("forecast"))


def standin_forecasts(weekly: DataFrame, min_weeks: int = 20, train_frac: float = 0.75, min_train: int = 4,
                      target: str = "total_quantity", keys=SERIES_KEYS) -> DataFrame:
    """Two exact forecasts on the same naive test rows: 'Naive' and 'Naive one-step'.

    Both come from one pass over the series windows; ``inline`` turns each test
    row into one row per model.
    """
    t = _holdout_frame(weekly, min_weeks, train_frac, min_train, target, keys)
    models = F.array(
        F.struct(F.lit(NAIVE).alias("model"), F.col("_last_train").alias("forecast")),
        F.struct(F.lit(NAIVE_ONE_STEP).alias("model"), F.col("_prev").alias("forecast")),
    )
    return t.select(*keys, "week_start", "step", "train_size", "actual", F.inline(models)).select(*FORECAST_COLUMNS)


def short_series_fallback(weekly: DataFrame, min_weeks: int = 20, season_length: int = 52,
                          train_frac: float = 0.75, min_train: int = 56,
                          target: str = "total_quantity", keys=SERIES_KEYS) -> DataFrame:
    """Flat forecast, reported as Holt-Winters, for series too short to smooth (n < season + 8)."""
    t = _holdout_frame(weekly, min_weeks, train_frac, min_train, target, keys, max_weeks=season_length + 8)
    return t.select(*keys, "week_start", F.lit(HOLT_WINTERS).alias("model"), F.lit("fallback").alias("method"),
                    "step", "train_size", "actual", F.col("_last_train").alias("forecast"))


def _split_cte(name: str, min_train: int, extra: str = "") -> str:
    size = f"greatest(floor(0.75 * n), {min_train})"
    return f"""
{name} AS (
  SELECT *, CAST(CASE WHEN {size} >= n THEN n - 4 ELSE {size} END AS INTEGER) AS train_size
  FROM (SELECT *, CAST(row_number() OVER (PARTITION BY product_id, region ORDER BY week_start) AS INTEGER) AS row_no,
               count(*) OVER (PARTITION BY product_id, region) AS n,
               lag(total_quantity) OVER (PARTITION BY product_id, region ORDER BY week_start) AS prev
        FROM weekly) {extra}
)"""


def standin_ctes() -> str:
    """DuckDB CTEs from ``weekly`` to the stand-in ``forecasts`` table."""
    from restock.operators.demand import DEMAND_CTES

    return DEMAND_CTES + "," + _split_cte("sz", 4) + """,
holdout AS (
  SELECT *, max(CASE WHEN row_no = train_size THEN total_quantity END)
              OVER (PARTITION BY product_id, region) AS last_train
  FROM sz WHERE n >= 20
),
forecasts AS (
  SELECT product_id, region, week_start, 'Naive' AS model, CAST(row_no - train_size AS INTEGER) AS step,
         train_size, CAST(total_quantity AS BIGINT) AS actual, CAST(last_train AS DOUBLE) AS forecast
  FROM holdout WHERE row_no > train_size
  UNION ALL
  SELECT product_id, region, week_start, 'Naive one-step' AS model, CAST(row_no - train_size AS INTEGER) AS step,
         train_size, CAST(total_quantity AS BIGINT) AS actual, CAST(prev AS DOUBLE) AS forecast
  FROM holdout WHERE row_no > train_size
)"""


STANDIN_CTES = standin_ctes()

SERIES_HOLDOUT_SPLIT_SQL = f"""WITH {STANDIN_CTES}
SELECT product_id, region, week_start, total_quantity, row_no, train_size, row_no > train_size AS is_test FROM sz"""
NAIVE_ONE_STEP_SQL = f"""WITH {STANDIN_CTES}
SELECT product_id, region, week_start, CAST(total_quantity AS BIGINT) AS actual, CAST(prev AS DOUBLE) AS forecast
FROM sz"""
NAIVE_HOLDOUT_SQL = f"WITH {STANDIN_CTES} SELECT * FROM forecasts WHERE model = 'Naive'"
SHORT_SERIES_FALLBACK_SQL = f"""WITH {STANDIN_CTES}, {_split_cte("hw", 56)},
hwl AS (SELECT *, max(CASE WHEN row_no = train_size THEN total_quantity END)
                    OVER (PARTITION BY product_id, region) AS last_train
        FROM hw WHERE n >= 20 AND n < 60)
SELECT product_id, region, week_start, 'Holt-Winters' AS model, 'fallback' AS method,
       CAST(row_no - train_size AS INTEGER) AS step, train_size, CAST(total_quantity AS BIGINT) AS actual,
       CAST(last_train AS DOUBLE) AS forecast
FROM hwl WHERE row_no > train_size"""
