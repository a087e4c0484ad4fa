"""Forecast accuracy per series and model, pooled, and summarised per model.

With e = actual - forecast over a series' test rows: MAPE is 100 * mean(|e| / actual)
over rows with a positive actual, RMSE is sqrt(mean(e^2)), residual_std is the
population deviation of e. The per-model summary uses exact medians computed by
distributed ranking, never by gathering a model's series into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from restock.functions.columns import half_even
from restock.functions.ranking import grouped_mean_median
from restock.operators.baselines import FORECAST_COLUMNS, HOLT_WINTERS, NAIVE
from restock.operators.demand import SERIES_KEYS

METRIC_COLUMNS = ("product_id", "region", "category", "model", "mape", "rmse", "residual_std",
                  "train_size", "test_size")

BOOSTED_TREES = "Gradient-boosted trees"
ADDITIVE = "Additive model"

# Display order of the known models; any other model sorts after them by name.
MODEL_ORDER = {NAIVE: 1, HOLT_WINTERS: 2, BOOSTED_TREES: 3, ADDITIVE: 4}
OTHER_MODEL_ORDER = 5


def _error() -> F.Column:
    return F.col("actual").cast(DoubleType()) - F.col("forecast")


def _metric_aggs() -> list[F.Column]:
    e = _error()
    return [
        (F.avg(F.when(F.col("actual") > 0, F.abs(e) / F.col("actual"))) * 100.0).alias("mape"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.stddev_pop(e).alias("residual_std"),
    ]


def series_categories(weekly: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """(keys, category): the category of each series' weekly rows."""
    return weekly.groupBy(*keys).agg(F.min("category").alias("category"))


def forecast_metrics(forecasts: DataFrame, categories: DataFrame, keys=SERIES_KEYS,
                     extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per series and model with MAPE, RMSE, residual deviation and split sizes.

    ``extra`` names further grouping columns carried into the result, such as the
    smoothing method.
    """
    m = forecasts.groupBy(*keys, "model", *extra).agg(
        *_metric_aggs(),
        F.max("train_size").cast(IntegerType()).alias("train_size"),
        F.count(F.lit(1)).alias("test_size"),
    )
    cols = list(METRIC_COLUMNS)
    return m.join(categories, list(keys), "left").select(*cols[:4], *extra, *cols[4:])


def shared_weeks(*forecasts: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """All models' forecasts, stacked, of the weeks that every one of them covers.

    Each table holds one model's forecasts, one row per series and week.
    """
    stacked = union_model_results(*[f.select(*FORECAST_COLUMNS) for f in forecasts])
    models = F.count(F.lit(1)).over(Window.partitionBy(*keys, "week_start"))
    return stacked.withColumn("_models", models).where(F.col("_models") == len(forecasts)).drop("_models")


def comparison_coverage(weekly: DataFrame, metrics: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """One row: series with demand, those that the metrics compare, and those left out."""
    compared = metrics.select(*keys).distinct().withColumn("_compared", F.lit(1))
    return weekly.select(*keys).distinct().join(compared, list(keys), "left").agg(
        F.count(F.lit(1)).alias("series"), F.count("_compared").alias("compared"),
        F.count_if(F.col("_compared").isNull()).alias("left_out"))


def pooled_metrics(forecasts: DataFrame) -> DataFrame:
    """The same metrics over all test rows of each model; keys are 'ALL'.

    train_size sums each series' training size, read once per series from its
    first test step.
    """
    m = forecasts.groupBy("model").agg(
        *_metric_aggs(),
        F.sum(F.when(F.col("step") == 1, F.col("train_size"))).cast(IntegerType()).alias("train_size"),
        F.count(F.lit(1)).alias("test_size"),
    )
    return m.select(F.lit("ALL").alias("product_id"), F.lit("ALL").alias("region"), F.lit("ALL").alias("category"),
                    "model", "mape", "rmse", "residual_std", "train_size", "test_size")


def series_residual_stats(forecasts: DataFrame, model: str, keys=SERIES_KEYS) -> DataFrame:
    """Sample deviation of errors, mean absolute error and test weeks per series of one model."""
    e = _error()
    return forecasts.where(F.col("model") == model).groupBy(*keys).agg(
        F.stddev_samp(e).alias("residual_std"),
        F.avg(F.abs(e)).alias("mae"),
        F.count(F.lit(1)).alias("n_weeks"),
    )


def union_model_results(*results: DataFrame) -> DataFrame:
    """Stack metric tables by column name, keeping every row."""
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r, allowMissingColumns=True)
    return out


def model_order(col: F.Column) -> F.Column:
    expr = None
    for name, order in MODEL_ORDER.items():
        expr = F.when(col == name, order) if expr is None else expr.when(col == name, order)
    return expr.otherwise(OTHER_MODEL_ORDER).cast(IntegerType())


def _gain(baseline: str) -> F.Column:
    """100 * (B - m) / B from the rounded means; B is the baseline model's mean MAPE."""
    every = Window.partitionBy(F.lit(0))
    base = F.max(F.when(F.col("model") == baseline, F.col("mean_mape"))).over(every)
    return half_even(F.try_divide((base - F.col("mean_mape")) * 100.0, base), 1)


def model_summary(metrics: DataFrame) -> DataFrame:
    """Mean and median MAPE and RMSE per model, series count, and gains over the baselines.

    MAPE and RMSE are stacked and ranked in one distributed pass, from which the
    counts, means and exact medians all come. The gain windows run over the
    summary itself, one row per model.
    """
    stacked = metrics.select(
        "model", F.inline(F.array(F.struct(F.lit("mape").alias("_metric"), F.col("mape").alias("_v")),
                                  F.struct(F.lit("rmse").alias("_metric"), F.col("rmse").alias("_v"))))
    )
    stats = grouped_mean_median(stacked, ["model", "_metric"], "_v")

    def pick(metric: str, column: str) -> F.Column:
        return F.max(F.when(F.col("_metric") == metric, F.col(column)))

    s = stats.groupBy("model").agg(
        half_even(pick("mape", "_mean"), 1).alias("mean_mape"),
        half_even(pick("mape", "_median"), 1).alias("median_mape"),
        half_even(pick("rmse", "_mean"), 1).alias("mean_rmse"),
        half_even(pick("rmse", "_median"), 1).alias("median_rmse"),
        F.coalesce(pick("mape", "_n"), F.lit(0)).alias("n_series"),
    )
    models = metrics.select("model").distinct()
    s = models.join(s, "model", "left").fillna(0, subset=["n_series"])
    s = s.withColumns({"vs_naive_improvement_pct": _gain(NAIVE), "vs_hw_improvement_pct": _gain(HOLT_WINTERS)})
    return s.select("model", "mean_mape", "median_mape", "mean_rmse", "median_rmse",
                    F.col("n_series").cast(LongType()), "vs_naive_improvement_pct", "vs_hw_improvement_pct")


def model_category_breakdown(metrics: DataFrame) -> DataFrame:
    """Mean MAPE and series count per model and category."""
    return metrics.groupBy("model", "category").agg(
        half_even(F.avg("mape"), 1).alias("mean_mape"), F.count("mape").alias("n_series")
    )


def best_model(summary: DataFrame) -> DataFrame:
    """The model with the lowest mean MAPE; ties go to the earlier model in display order."""
    ranked = summary.where(F.col("mean_mape").isNotNull())
    pick = F.min_by(
        F.struct("model", "mean_mape", "vs_naive_improvement_pct", "vs_hw_improvement_pct"),
        F.struct("mean_mape", model_order(F.col("model")).alias("o"), "model"),
    )
    return ranked.agg(pick.alias("b")).select("b.model", "b.mean_mape", "b.vs_naive_improvement_pct",
                                                "b.vs_hw_improvement_pct").where(F.col("model").isNotNull())


def _metric_sql() -> str:
    return f"""100 * avg(CASE WHEN actual > 0 THEN abs(actual - forecast) / actual END) AS mape,
         sqrt(avg((actual - forecast) * (actual - forecast))) AS rmse,
         stddev_pop(actual - forecast) AS residual_std"""


def metric_ctes() -> str:
    from restock.operators.baselines import STANDIN_CTES

    return STANDIN_CTES + f""",
cats AS (SELECT product_id, region, min(category) AS category FROM weekly GROUP BY product_id, region),
metrics AS (
  SELECT f.product_id, f.region, c.category, f.model, {_metric_sql()},
         CAST(max(train_size) AS INTEGER) AS train_size, count(*) AS test_size
  FROM forecasts f LEFT JOIN cats c ON f.product_id = c.product_id AND f.region = c.region
  GROUP BY f.product_id, f.region, c.category, f.model
),
pooled AS (
  SELECT 'ALL' AS product_id, 'ALL' AS region, 'ALL' AS category, model, {_metric_sql()},
         CAST(sum(CASE WHEN step = 1 THEN train_size END) AS INTEGER) AS train_size, count(*) AS test_size
  FROM forecasts GROUP BY model
),
summary0 AS (
  SELECT model, round_even(avg(mape), 1) AS mean_mape, round_even(median(mape), 1) AS median_mape,
         round_even(avg(rmse), 1) AS mean_rmse, round_even(median(rmse), 1) AS median_rmse,
         count(mape) AS n_series
  FROM metrics GROUP BY model
),
summary AS (
  SELECT s.*,
         round_even(CASE WHEN nv.m IS NULL OR nv.m = 0 THEN NULL ELSE (nv.m - s.mean_mape) * 100.0 / nv.m END, 1)
           AS vs_naive_improvement_pct,
         round_even(CASE WHEN hw.m IS NULL OR hw.m = 0 THEN NULL ELSE (hw.m - s.mean_mape) * 100.0 / hw.m END, 1)
           AS vs_hw_improvement_pct
  FROM summary0 s
  LEFT JOIN (SELECT max(mean_mape) AS m FROM summary0 WHERE model = 'Naive') nv ON true
  LEFT JOIN (SELECT max(mean_mape) AS m FROM summary0 WHERE model = 'Holt-Winters') hw ON true
)"""


METRIC_CTES = metric_ctes()

FORECAST_METRICS_SQL = f"WITH {METRIC_CTES} SELECT * FROM metrics"
POOLED_METRICS_SQL = f"WITH {METRIC_CTES} SELECT * FROM pooled"
SERIES_RESIDUAL_STATS_SQL = f"""WITH {METRIC_CTES}
SELECT product_id, region, stddev_samp(actual - forecast) AS residual_std, avg(abs(actual - forecast)) AS mae,
       count(*) AS n_weeks
FROM forecasts WHERE model = 'Naive one-step' GROUP BY product_id, region"""
UNION_MODEL_RESULTS_SQL = f"WITH {METRIC_CTES} SELECT * FROM metrics UNION ALL SELECT * FROM pooled"
MODEL_SUMMARY_SQL = f"WITH {METRIC_CTES} SELECT * FROM summary"
MODEL_CATEGORY_BREAKDOWN_SQL = f"""WITH {METRIC_CTES}
SELECT model, category, round_even(avg(mape), 1) AS mean_mape, count(mape) AS n_series
FROM metrics GROUP BY model, category"""
BEST_MODEL_SQL = f"""WITH {METRIC_CTES}
SELECT model, mean_mape, vs_naive_improvement_pct, vs_hw_improvement_pct FROM summary
WHERE mean_mape IS NOT NULL
ORDER BY mean_mape, CASE model WHEN 'Naive' THEN 1 WHEN 'Holt-Winters' THEN 2
                               WHEN '{BOOSTED_TREES}' THEN 3 WHEN '{ADDITIVE}' THEN 4 ELSE 5 END, model
LIMIT 1"""


def interval_coverage(forecasts: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Per series and model: test weeks, weeks whose actual lies inside the interval, and the share.

    A well-calibrated 95% interval covers about 95% of test weeks; much less means
    the interval is too narrow for the safety stock drawn from it.
    """
    inside = (F.col("actual") >= F.col("forecast_lower")) & (F.col("actual") <= F.col("forecast_upper"))
    return forecasts.groupBy(*keys, "model").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sum(inside.cast(IntegerType())).cast(LongType()).alias("n_inside"),
    ).withColumn("coverage", F.col("n_inside") / F.col("n_test"))
