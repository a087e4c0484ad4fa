"""Time-series features per product-region series.

A series is the weekly rows of one (product_id, region) ordered by week start.
Offsets count rows, not calendar weeks: weeks without orders have no row. Every
window is partitioned by the series, which holds one row per week however large
the data grows, and all windows share one ordering (the ISO year-week number,
which rises with week_start), so Spark plans them as one exchange and one sort.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from restock.functions.columns import iso_year
from restock.functions.ranking import sorted_codes
from restock.operators.demand import DEMAND_CTES, SERIES_KEYS, WEEKLY_COLUMNS

LAGS = (1, 2, 4, 8, 12)
ROLLING = (4, 8, 12)
SLOPE_ROWS = 8

# The 28 model features, in model input order.
MODEL_FEATURES = (
    "lag_1w",
    "lag_2w",
    "lag_4w",
    "lag_8w",
    "lag_12w",
    "roll_mean_4w",
    "roll_mean_8w",
    "roll_mean_12w",
    "roll_std_4w",
    "roll_std_8w",
    "roll_std_12w",
    "roll_min_4w",
    "roll_max_4w",
    "trend_slope_8w",
    "week_of_year",
    "month",
    "quarter",
    "year",
    "sin_week",
    "cos_week",
    "sin_month",
    "cos_month",
    "is_q4",
    "is_q1",
    "is_promo_week",
    "supply_disruption",
    "yoy_qty",
    "demand_momentum",
)

FEATURE_GROUPS = {
    "lag_features": ["lag_1w", "lag_2w", "lag_4w", "lag_8w", "lag_12w"],
    "rolling_mean_features": ["roll_mean_4w", "roll_mean_8w", "roll_mean_12w"],
    "rolling_std_features": ["roll_std_4w", "roll_std_8w", "roll_std_12w"],
    "rolling_extrema_features": ["roll_min_4w", "roll_max_4w"],
    "trend_slope": ["trend_slope_8w"],
    "calendar_features": ["week_of_year", "month", "quarter", "year", "is_q4", "is_q1"],
    "fourier_features": ["sin_week", "cos_week", "sin_month", "cos_month"],
    "signal_flags": ["is_promo_week", "supply_disruption"],
    "yoy_features": ["yoy_qty", "yoy_growth"],
    "demand_momentum": ["demand_momentum"],
}

# Mean discount above which a week counts as a promotion, and late share (%) above
# which it counts as a supply disruption.
PROMO_DISCOUNT = 0.10
DISRUPTION_LATE_PCT = 25


def iso_week_key(d: Column) -> Column:
    """ISO year * 100 + ISO week: unique per Monday and rising with the date."""
    return iso_year(d) * 100 + F.weekofyear(d)


def _series_order(keys) -> Window:
    return Window.partitionBy(*keys).orderBy("_iso_key")


def _guarded(agg: Column, frame: Window, needed: int, y: str, otherwise=None) -> Column:
    enough = F.count(y).over(frame) >= needed
    out = F.when(enough, agg.over(frame))
    return out.otherwise(otherwise) if otherwise is not None else out


def _looks_back_on(changed: str, w: Window) -> Column:
    """Whether a weekly row's features depend on a row that is marked as changed, itself included."""
    near = F.max(changed).over(w.rowsBetween(-max(*LAGS, *ROLLING, SLOPE_ROWS), 0))
    year_ago = F.max(changed).over(w.rangeBetween(-100, -100))
    return F.coalesce(near, F.lit(False)) | F.coalesce(year_ago, F.lit(False))


def calendar_columns(d: Column) -> dict[str, Column]:
    """The features that a week's date alone decides."""
    two_pi = 2.0 * math.pi
    whole = {"week_of_year": F.weekofyear(d), "month": F.month(d), "quarter": F.quarter(d), "year": F.year(d),
             "is_q4": F.quarter(d) == 4, "is_q1": F.quarter(d) == 1}
    return {name: value.cast(IntegerType()) for name, value in whole.items()} | {
        "sin_week": F.sin(two_pi * F.weekofyear(d) / 52.0),
        "cos_week": F.cos(two_pi * F.weekofyear(d) / 52.0),
        "sin_month": F.sin(two_pi * F.month(d) / 12.0),
        "cos_month": F.cos(two_pi * F.month(d) / 12.0),
    }


def add_features(weekly: DataFrame, target: str = "total_quantity", keys=SERIES_KEYS,
                 discount_col: str = "avg_discount_rate", late_col: str = "late_delivery_pct",
                 changed: str | None = None) -> DataFrame:
    """Weekly rows plus the 28 model features and yoy_growth; year becomes the calendar year.

    Where the column ``changed`` marks rows, ``stale`` tells which features depend on a marked one.
    """
    w = _series_order(keys)
    y = F.col(target)
    base = weekly.withColumns({"_iso_key": iso_week_key(F.col("week_start")), "_pos": F.lit(0)})
    base = base.withColumn("_pos", F.row_number().over(w).cast(DoubleType()))
    cols: dict[str, Column] = {}
    for k in LAGS:
        cols[f"lag_{k}w"] = F.lag(y, k).over(w).cast(LongType())
    for k in ROLLING:
        frame = w.rowsBetween(-k, -1)
        cols[f"roll_mean_{k}w"] = _guarded(F.avg(y), frame, k // 2, target)
        cols[f"roll_std_{k}w"] = _guarded(F.stddev_samp(y), frame, k // 2, target, F.lit(0.0))
    four = w.rowsBetween(-4, -1)
    cols["roll_min_4w"] = _guarded(F.min(y), four, 2, target).cast(LongType())
    cols["roll_max_4w"] = _guarded(F.max(y), four, 2, target).cast(LongType())
    cols["trend_slope_8w"] = _guarded(F.regr_slope(y, F.col("_pos")), w.rowsBetween(-SLOPE_ROWS, -1), 3, target)
    year_ago = Window.partitionBy(*keys).orderBy("_iso_key").rangeBetween(-100, -100)
    cols["yoy_qty"] = F.max(y).over(year_ago).cast(LongType())
    cols |= calendar_columns(F.col("week_start"))
    cols["is_promo_week"] = F.coalesce(F.col(discount_col) > PROMO_DISCOUNT, F.lit(False)).cast(IntegerType())
    cols["supply_disruption"] = F.coalesce(F.col(late_col) > DISRUPTION_LATE_PCT, F.lit(False)).cast(IntegerType())
    if changed:
        cols["stale"] = _looks_back_on(changed, w)
    out = base.withColumns(cols)
    out = out.withColumns(
        {
            "yoy_growth": F.try_divide(y - F.col("yoy_qty"), F.col("yoy_qty")).cast(DoubleType()),
            "demand_momentum": F.try_divide(y - F.col("lag_4w"), F.col("lag_4w")).cast(DoubleType()),
        }
    )
    return out.drop("_iso_key", "_pos")


FEATURE_MATRIX_COLUMNS = tuple(WEEKLY_COLUMNS) + tuple(
    c for c in MODEL_FEATURES if c != "year" and c != "yoy_qty" and c != "demand_momentum"
) + ("yoy_qty", "yoy_growth", "demand_momentum")


def feature_matrix(weekly: DataFrame, target: str = "total_quantity", keys=SERIES_KEYS) -> DataFrame:
    """The 41-column feature matrix: 13 weekly columns and 28 feature columns, short histories kept."""
    return add_features(weekly, target, keys).select(*FEATURE_MATRIX_COLUMNS)


def feature_group(weekly: DataFrame, group: str) -> DataFrame:
    """Keys, week_start and one family of features."""
    return add_features(weekly).select(*SERIES_KEYS, "week_start", *FEATURE_GROUPS[group])


def encode_categoricals(weekly: DataFrame) -> DataFrame:
    """Zero-based codes of product, category and region in sorted text order."""
    out = weekly.select(*SERIES_KEYS, "week_start", "category")
    codes = sorted_codes(weekly, {"product_id": "product_code", "category": "category_code", "region": "region_code"})
    for column, table in codes.items():
        out = out.join(table, column, "left")
    return out.select(*SERIES_KEYS, "week_start", "product_code", "category_code", "region_code")


def model_ready_rows(features: DataFrame, target: str = "total_quantity") -> DataFrame:
    """Rows with every model feature and the target present."""
    cols = [*SERIES_KEYS, "week_start", target, *MODEL_FEATURES]
    return features.select(*cols).dropna(subset=[target, *MODEL_FEATURES])


def _guard_sql(agg: str, frame: str, needed: int, otherwise: str = "NULL") -> str:
    return f"CASE WHEN count(total_quantity) OVER ({frame}) >= {needed} THEN {agg} OVER ({frame}) ELSE {otherwise} END"


def features_cte(weekly: str = "weekly") -> str:
    """The steps from a table of weekly demand to its features."""
    w = "PARTITION BY product_id, region ORDER BY week_start"
    lags = ",\n".join(f"  CAST(lag(total_quantity, {k}) OVER ({w}) AS BIGINT) AS lag_{k}w" for k in LAGS)
    rolls = []
    for k in ROLLING:
        f = f"{w} ROWS BETWEEN {k} PRECEDING AND 1 PRECEDING"
        rolls.append(f"  {_guard_sql('avg(total_quantity)', f, k // 2)} AS roll_mean_{k}w")
        rolls.append(f"  {_guard_sql('stddev_samp(total_quantity)', f, k // 2, '0.0')} AS roll_std_{k}w")
    f4 = f"{w} ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING"
    f8 = f"{w} ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING"
    return f"""
pos AS (SELECT *, CAST(row_number() OVER ({w}) AS DOUBLE) AS _pos,
               isoyear(week_start) * 100 + week(week_start) AS _iso_key FROM {weekly}),
feat AS (
  SELECT * EXCLUDE (year), 
{lags},
{",".join(chr(10) + r for r in rolls)},
  CAST({_guard_sql('min(total_quantity)', f4, 2)} AS BIGINT) AS roll_min_4w,
  CAST({_guard_sql('max(total_quantity)', f4, 2)} AS BIGINT) AS roll_max_4w,
  {_guard_sql('regr_slope(total_quantity, _pos)', f8, 3)} AS trend_slope_8w,
  CAST(week(week_start) AS INTEGER) AS week_of_year,
  CAST(month(week_start) AS INTEGER) AS month,
  CAST(quarter(week_start) AS INTEGER) AS quarter,
  CAST(year(week_start) AS INTEGER) AS year,
  CAST(quarter(week_start) = 4 AS INTEGER) AS is_q4,
  CAST(quarter(week_start) = 1 AS INTEGER) AS is_q1,
  sin(2 * pi() * week(week_start) / 52.0) AS sin_week,
  cos(2 * pi() * week(week_start) / 52.0) AS cos_week,
  sin(2 * pi() * month(week_start) / 12.0) AS sin_month,
  cos(2 * pi() * month(week_start) / 12.0) AS cos_month,
  CAST(COALESCE(avg_discount_rate > {PROMO_DISCOUNT}, false) AS INTEGER) AS is_promo_week,
  CAST(COALESCE(late_delivery_pct > {DISRUPTION_LATE_PCT}, false) AS INTEGER) AS supply_disruption
  FROM pos
),
feat2 AS (
  SELECT f.*, CAST(p.total_quantity AS BIGINT) AS yoy_qty
  FROM feat f LEFT JOIN pos p
    ON p.product_id = f.product_id AND p.region = f.region AND p._iso_key = f._iso_key - 100
),
features AS (
  SELECT * EXCLUDE (_pos, _iso_key),
         CASE WHEN yoy_qty IS NULL OR yoy_qty = 0 THEN NULL
              ELSE (total_quantity - yoy_qty)::DOUBLE / yoy_qty END AS yoy_growth,
         CASE WHEN lag_4w IS NULL OR lag_4w = 0 THEN NULL
              ELSE (total_quantity - lag_4w)::DOUBLE / lag_4w END AS demand_momentum
  FROM feat2
)"""


FEATURE_CTES = DEMAND_CTES + "," + features_cte()


def _group_sql(group: str) -> str:
    return f"WITH {FEATURE_CTES} SELECT product_id, region, week_start, {', '.join(FEATURE_GROUPS[group])} FROM features"


FEATURE_GROUP_SQL = {group: _group_sql(group) for group in FEATURE_GROUPS}
FEATURE_MATRIX_SQL = f"WITH {FEATURE_CTES} SELECT {', '.join(FEATURE_MATRIX_COLUMNS)} FROM features"
MODEL_READY_ROWS_SQL = f"""WITH {FEATURE_CTES}
SELECT product_id, region, week_start, total_quantity, {', '.join(MODEL_FEATURES)} FROM features
WHERE {' AND '.join(f'{c} IS NOT NULL' for c in MODEL_FEATURES)}"""
ENCODE_CATEGORICALS_SQL = f"""WITH {DEMAND_CTES},
pc AS (SELECT product_id, CAST(dense_rank() OVER (ORDER BY product_id) - 1 AS INTEGER) AS product_code
       FROM (SELECT DISTINCT product_id FROM weekly)),
cc AS (SELECT category, CAST(dense_rank() OVER (ORDER BY category) - 1 AS INTEGER) AS category_code
       FROM (SELECT DISTINCT category FROM weekly)),
rc AS (SELECT region, CAST(dense_rank() OVER (ORDER BY region) - 1 AS INTEGER) AS region_code
       FROM (SELECT DISTINCT region FROM weekly))
SELECT w.product_id, w.region, w.week_start, pc.product_code, cc.category_code, rc.region_code
FROM weekly w JOIN pc USING (product_id) JOIN cc USING (category) JOIN rc USING (region)"""
