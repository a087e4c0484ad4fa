"""Flat report tables for dashboards: forecast views, cost heatmap, KPIs and chart data.

Grids (week x category, category x region) pair the distinct keys of the grouped
sums, which are few, and show zero for pairs without rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from restock.functions.columns import half_even
from restock.operators.baselines import HOLT_WINTERS, NAIVE
from restock.operators.demand import SERIES_KEYS
from restock.operators.evaluation import ADDITIVE, BOOSTED_TREES, model_order

# One-line descriptions of the known models for the accuracy view.
MODEL_NOTES = {
    NAIVE: "Last training value repeated over the test span",
    HOLT_WINTERS: "Exponential smoothing with additive trend and 52-week season",
    BOOSTED_TREES: "One gradient-boosted tree model over lag, rolling and calendar features",
    ADDITIVE: "Piecewise-linear trend, yearly seasonality and holiday effects",
}


def view_forecast_vs_actual(weekly: DataFrame, forecasts: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Every weekly actual, with the model's forecast on its test weeks (else NULL)."""
    f = forecasts.select(*keys, "week_start", F.col("forecast").alias("model_forecast"))
    return weekly.join(f, [*keys, "week_start"], "left").select(
        "week_start", "product_id", "product_name", "category", "region",
        F.col("total_quantity").alias("actual_demand"), "model_forecast",
    )


def view_cost_heatmap(impact: DataFrame, weekly: DataFrame) -> DataFrame:
    """Costs, savings and demand per category and region."""
    product_category = weekly.groupBy("product_id").agg(F.min("category").alias("category"))
    costs = impact.join(product_category, "product_id", "left").groupBy("category", "region").agg(
        F.sum("overstock_cost_baseline").alias("total_overstock_cost_baseline"),
        F.sum("overstock_cost_improved").alias("total_overstock_cost_improved"),
        F.sum("stockout_cost_baseline").alias("total_stockout_cost_baseline"),
        F.sum("stockout_cost_improved").alias("total_stockout_cost_improved"),
        F.sum("savings").alias("total_savings"),
        F.count("savings").alias("n_skus"),
    )
    demand = weekly.groupBy("category", "region").agg(
        F.avg("total_quantity").alias("avg_weekly_demand"),
        F.sum("total_quantity").cast(LongType()).alias("total_units_sold"),
        F.sum("total_revenue").cast(DoubleType()).alias("total_revenue"),
    )
    h = costs.join(demand, ["category", "region"], "left")
    money = ("total_overstock_cost_baseline", "total_overstock_cost_improved", "total_stockout_cost_baseline",
             "total_stockout_cost_improved", "total_savings", "avg_weekly_demand", "total_revenue")
    per_sku = half_even(F.try_divide(F.col("total_savings"), F.col("n_skus")), 0)
    return h.select(
        "category", "region", *[half_even(F.col(c), 2).alias(c) for c in money[:5]], "n_skus",
        half_even(F.col("avg_weekly_demand"), 2).alias("avg_weekly_demand"), "total_units_sold",
        half_even(F.col("total_revenue"), 2).alias("total_revenue"), per_sku.alias("savings_per_sku"),
    )


def view_kpis(summary: DataFrame, models: DataFrame) -> DataFrame:
    """Headline money figures and the best model's accuracy gain, one KPI per row."""
    m = models.agg(
        F.max(F.when(F.col("model") == NAIVE, F.col("mean_mape"))).alias("_naive"),
        F.max(F.when(F.col("model") == HOLT_WINTERS, F.col("mean_mape"))).alias("_hw"),
        F.min("mean_mape").alias("_best"),
        F.max((F.col("model") == NAIVE).cast(IntegerType())).alias("_has_naive"),
        F.max((F.col("model") == HOLT_WINTERS).cast(IntegerType())).alias("_has_hw"),
    ).withColumn("_k", F.lit(0))
    s = summary.withColumn("_k", F.lit(0)).join(m, "_k")

    def gain(base: str) -> F.Column:
        return half_even(F.try_divide((F.col(base) - F.col("_best")) * 100.0, F.col(base)), 1)

    def row(kpi: str, value: F.Column, fmt: str, note: F.Column, keep: F.Column) -> F.Column:
        return F.struct(F.lit(kpi).alias("kpi"), value.cast(DoubleType()).alias("value"), F.lit(fmt).alias("format"),
                        note.alias("note"), keep.alias("_keep"))

    yes = F.lit(True)
    rows = F.array(
        row("Total Annual Savings", F.col("total_annual_savings"), "currency",
            F.format_string("%.1f%% lower yearly inventory cost", F.col("savings_pct")), yes),
        row("Overstock Cost Savings", F.col("overstock_savings"), "currency",
            F.lit("Smaller safety stock from smaller forecast errors"), yes),
        row("Stockout Cost Savings", F.col("stockout_savings"), "currency", F.lit("Fewer expected lost sales"), yes),
        row("Baseline Annual Inv. Cost", F.col("total_cost_baseline"), "currency",
            F.concat(F.lit("Policy from "), F.col("model_baseline")), yes),
        row("Improved Annual Inv. Cost", F.col("total_cost_improved"), "currency",
            F.concat(F.lit("Policy from "), F.col("model_improved")), yes),
        row("MAPE Improvement vs Naive", gain("_naive"), "percent",
            F.format_string("Naive %.1f%%, best %.1f%%", F.col("_naive"), F.col("_best")),
            F.coalesce(F.col("_has_naive") == 1, F.lit(False))),
        row("MAPE Improvement vs Holt-Winters", gain("_hw"), "percent",
            F.format_string("Holt-Winters %.1f%%, best %.1f%%", F.col("_hw"), F.col("_best")),
            F.coalesce(F.col("_has_hw") == 1, F.lit(False))),
    )
    return s.select(F.inline(rows)).where("_keep").drop("_keep")


def view_model_accuracy(summary: DataFrame) -> DataFrame:
    """The model summary with a display order and a note per model."""
    note = None
    for name, text in MODEL_NOTES.items():
        cond = F.col("model") == name
        note = F.when(cond, text) if note is None else note.when(cond, text)
    return summary.select(
        "model", "mean_mape", "median_mape", "mean_rmse", "vs_naive_improvement_pct", "vs_hw_improvement_pct",
        "n_series", model_order(F.col("model")).alias("model_order"), note.otherwise("").alias("model_note"),
    )


def _full_grid(df: DataFrame, row_key: str, col_key: str, value: str, out: str) -> DataFrame:
    """Sums for every pair of a row and a column key that occur anywhere, 0 where a pair has no rows.

    A pair whose values are all NULL stays NULL. Keys are compared exactly, so
    spellings that differ in case are separate keys.
    """
    sums = df.groupBy(row_key, col_key).agg(F.sum(value).alias(out)).withColumn("_present", F.lit(True))
    # Both keys are bounded (weeks, categories, regions), and the pairs are what is returned.
    whole = F.collect_list("_own").over(Window.partitionBy(F.lit(0)))
    rows = sums.groupBy(F.col(row_key).alias("_row")).agg(F.collect_set(col_key).alias("_own"))
    pairs = rows.select("_row", whole.alias("_all")).select("_row", F.explode(F.array_distinct(F.flatten("_all"))).alias("_col"))
    return pairs.join(sums, F.col("_row").eqNullSafe(F.col(row_key)) & (F.col("_col") == F.col(col_key)), "left").select(
        F.col("_row").alias(row_key), F.col("_col").alias(col_key),
        F.when(F.col("_present"), F.col(out)).otherwise(0).alias(out))


def category_demand_pivot(weekly: DataFrame) -> DataFrame:
    """Units for every week and category present anywhere, 0 where a category has none."""
    grid = _full_grid(weekly, "week_start", "category", "total_quantity", "units")
    return grid.select("week_start", "category", F.col("units").cast(LongType()))


def top_product_forecasts(view: DataFrame, top: DataFrame) -> DataFrame:
    """Rows of the forecast view for the top products, regions kept separate."""
    return view.join(top.select("product_id"), "product_id", "left_semi").select(
        "week_start", "product_id", "region", "actual_demand", "model_forecast"
    )


def overstock_pivot(heatmap: DataFrame) -> DataFrame:
    """Baseline overstock cost in thousands on the full category x region grid."""
    grid = _full_grid(heatmap, "category", "region", "total_overstock_cost_baseline", "_v")
    return grid.select("category", "region", (F.col("_v").cast(DoubleType()) / 1000.0).alias("overstock_k"))


def seasonal_profile(weekly: DataFrame) -> DataFrame:
    """Mean weekly units per series-week by ISO week of the year and category."""
    return weekly.groupBy(F.weekofyear("week_start").cast(IntegerType()).alias("iso_week"), "category").agg(
        F.avg("total_quantity").alias("avg_units")
    )


def top_safety_stock(comparison: DataFrame, products: DataFrame, n: int = 20) -> DataFrame:
    """The n series with the largest baseline safety stock, beside the improved one."""
    top = comparison.orderBy(F.desc("safety_stock_units_baseline"), "product_id", "region").limit(n)
    names = products.select("product_id", F.substring("product_name", 1, 25).alias("_name"))
    return top.join(names, "product_id", "left").select(
        "product_id", "region", F.coalesce(F.col("_name"), F.col("product_id")).alias("label"),
        "safety_stock_units_baseline", "safety_stock_units_improved",
    )


def report_ctes() -> str:
    from restock.operators.impact import IMPACT_CTES

    return IMPACT_CTES + """,
fview AS (
  SELECT w.week_start, w.product_id, w.product_name, w.category, w.region, w.total_quantity AS actual_demand,
         f.forecast AS model_forecast
  FROM weekly w LEFT JOIN (SELECT * FROM forecasts WHERE model = 'Naive one-step') f
    ON w.product_id = f.product_id AND w.region = f.region AND w.week_start = f.week_start
),
pcat AS (SELECT product_id, min(category) AS category FROM weekly GROUP BY product_id),
hcost AS (
  SELECT pc.category, i.region,
         sum(overstock_cost_baseline) AS ob, sum(overstock_cost_improved) AS oi,
         sum(stockout_cost_baseline) AS sb, sum(stockout_cost_improved) AS si,
         sum(savings) AS sv, count(savings) AS n_skus
  FROM impact i LEFT JOIN pcat pc ON i.product_id = pc.product_id GROUP BY pc.category, i.region
),
hdem AS (
  SELECT category, region, avg(total_quantity) AS awd, CAST(sum(total_quantity) AS BIGINT) AS total_units_sold,
         CAST(sum(total_revenue) AS DOUBLE) AS rev
  FROM weekly GROUP BY category, region
),
heatmap AS (
  SELECT h.category, h.region, round_even(ob, 2) AS total_overstock_cost_baseline,
         round_even(oi, 2) AS total_overstock_cost_improved, round_even(sb, 2) AS total_stockout_cost_baseline,
         round_even(si, 2) AS total_stockout_cost_improved, round_even(sv, 2) AS total_savings, n_skus,
         round_even(awd, 2) AS avg_weekly_demand, total_units_sold, round_even(rev, 2) AS total_revenue,
         round_even(CASE WHEN n_skus = 0 THEN NULL ELSE sv / n_skus END, 0) AS savings_per_sku
  FROM hcost h LEFT JOIN hdem d ON h.category IS NOT DISTINCT FROM d.category AND h.region = d.region
)"""


REPORT_CTES = report_ctes()

VIEW_FORECAST_VS_ACTUAL_SQL = f"WITH {REPORT_CTES} SELECT * FROM fview"
VIEW_COST_HEATMAP_SQL = f"WITH {REPORT_CTES} SELECT * FROM heatmap"
VIEW_MODEL_ACCURACY_SQL = f"""WITH {REPORT_CTES}
SELECT model, mean_mape, median_mape, mean_rmse, vs_naive_improvement_pct, vs_hw_improvement_pct, n_series,
       CAST(CASE model WHEN 'Naive' THEN 1 WHEN 'Holt-Winters' THEN 2 WHEN '{BOOSTED_TREES}' THEN 3
                       WHEN '{ADDITIVE}' THEN 4 ELSE 5 END AS INTEGER) AS model_order,
       CASE model {' '.join(f"WHEN '{k}' THEN '{v}'" for k, v in MODEL_NOTES.items())} ELSE '' END AS model_note
FROM summary"""
CATEGORY_DEMAND_PIVOT_SQL = f"""WITH {REPORT_CTES},
g AS (SELECT week_start, category, sum(total_quantity) AS u FROM weekly GROUP BY week_start, category)
SELECT wk.week_start, c.category, CAST(COALESCE(g.u, 0) AS BIGINT) AS units
FROM (SELECT DISTINCT week_start FROM weekly) wk CROSS JOIN (SELECT DISTINCT category FROM weekly) c
LEFT JOIN g ON g.week_start = wk.week_start AND g.category = c.category"""
TOP_PRODUCT_FORECASTS_SQL = f"""WITH {REPORT_CTES},
t AS (SELECT product_id FROM (SELECT product_id, sum(total_quantity) AS u FROM weekly GROUP BY product_id)
      ORDER BY u DESC, product_id LIMIT 6)
SELECT week_start, product_id, region, actual_demand, model_forecast FROM fview
WHERE product_id IN (SELECT product_id FROM t)"""
OVERSTOCK_PIVOT_SQL = f"""WITH {REPORT_CTES}
SELECT c.category, r.region, COALESCE(h.total_overstock_cost_baseline, 0) / 1000.0 AS overstock_k
FROM (SELECT DISTINCT category FROM heatmap WHERE category IS NOT NULL) c
CROSS JOIN (SELECT DISTINCT region FROM heatmap) r
LEFT JOIN heatmap h ON h.category = c.category AND h.region = r.region"""
SEASONAL_PROFILE_SQL = f"""WITH {REPORT_CTES}
SELECT CAST(weekofyear(week_start) AS INTEGER) AS iso_week, category, avg(total_quantity) AS avg_units
FROM weekly GROUP BY 1, category"""
TOP_SAFETY_STOCK_SQL = f"""WITH {REPORT_CTES},
t AS (SELECT * FROM comparison ORDER BY safety_stock_units_baseline DESC, product_id, region LIMIT 20)
SELECT t.product_id, t.region, COALESCE(substring(p.product_name, 1, 25), t.product_id) AS label,
       t.safety_stock_units_baseline, t.safety_stock_units_improved
FROM t LEFT JOIN products p ON t.product_id = p.product_id"""
