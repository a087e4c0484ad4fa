"""Yearly cost of a stock policy: overstock (holding safety stock) and stockouts.

Overstock = SS * unit cost * holding rate. Stockout = P(stockout) * 52 *
(0.5 * mu * L) * unit price * margin: the expected lost margin of half a lead
time's demand in each weekly review. Because safety stock is sized from the same
error deviation it is tested against, P(stockout) stays near 1 - Phi(z).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from restock.config import DEFAULTS
from restock.functions.columns import half_even
from restock.operators.baselines import NAIVE, NAIVE_ONE_STEP
from restock.operators.demand import SERIES_KEYS
from restock.operators.inventory import stockout_probability_expr

LOST_SALE_SHARE = 0.5


def policy_costs(policies: DataFrame, catalog: DataFrame, weeks_per_year: int = DEFAULTS.weeks_per_year) -> DataFrame:
    """Per policy row: overstock, stockout and total yearly cost (unrounded)."""
    priced = policies.join(
        catalog.select("product_id", F.col("unit_price").alias("_price"), F.col("margin_pct").alias("_margin")),
        "product_id", "left",
    )
    ss, mu, lead = F.col("safety_stock_units"), F.col("avg_weekly_demand"), F.col("lead_time_weeks")
    overstock = ss * F.col("unit_cost").cast(DoubleType()) * F.col("holding_rate")
    stockout = (stockout_probability_expr() * float(weeks_per_year) * (LOST_SALE_SHARE * mu * lead)
                * F.col("_price").cast(DoubleType()) * F.col("_margin").cast(DoubleType()))
    return priced.select(*SERIES_KEYS, "model", overstock.alias("overstock_cost"), stockout.alias("stockout_cost"),
                         (overstock + stockout).alias("total_cost"))


def impact_by_series(policies: DataFrame, catalog: DataFrame, baseline: str = NAIVE,
                     improved: str = NAIVE_ONE_STEP, keys=SERIES_KEYS) -> DataFrame:
    """Costs of both policies per series found in both, and the saving."""
    costs = policy_costs(policies, catalog)

    def side(model: str, suffix: str) -> DataFrame:
        return costs.where(F.col("model") == model).select(
            *keys, *[F.col(c).alias(f"{c}_{suffix}") for c in ("overstock_cost", "stockout_cost", "total_cost")]
        )

    both = side(baseline, "baseline").join(side(improved, "improved"), list(keys))
    b, i = F.col("total_cost_baseline"), F.col("total_cost_improved")
    pct = F.when(b.isNull() | i.isNull() | (b == 0), 0.0).otherwise((b - i) * 100.0 / b)
    return both.withColumns({"savings": b - i, "savings_pct": pct})


def impact_summary(impact: DataFrame, baseline: str = NAIVE, improved: str = NAIVE_ONE_STEP) -> DataFrame:
    """One row: yearly cost of both policies and the saving, split into overstock and stockout."""
    s = impact.agg(
        F.sum("total_cost_baseline").alias("_b"),
        F.sum("total_cost_improved").alias("_i"),
        F.sum("overstock_cost_baseline").alias("_ob"),
        F.sum("overstock_cost_improved").alias("_oi"),
        F.sum("stockout_cost_baseline").alias("_sb"),
        F.sum("stockout_cost_improved").alias("_si"),
    )
    b, i = F.col("_b"), F.col("_i")
    pct = F.when(b > 0, half_even((b - i) * 100.0 / b, 1)).otherwise(0.0)
    return s.select(
        F.lit(baseline).alias("model_baseline"),
        F.lit(improved).alias("model_improved"),
        half_even(b, 0).alias("total_cost_baseline"),
        half_even(i, 0).alias("total_cost_improved"),
        half_even(b - i, 0).alias("total_annual_savings"),
        pct.alias("savings_pct"),
        half_even(F.col("_ob") - F.col("_oi"), 0).alias("overstock_savings"),
        half_even(F.col("_sb") - F.col("_si"), 0).alias("stockout_savings"),
    )


def savings_waterfall(summary: DataFrame) -> DataFrame:
    """Four steps from baseline cost through both savings to improved cost."""
    b, o, s, i = (F.col(c) for c in ("total_cost_baseline", "overstock_savings", "stockout_savings",
                                     "total_cost_improved"))
    def step(n: int, label: str, value: F.Column, start: F.Column) -> F.Column:
        return F.struct(F.lit(n).alias("step"), F.lit(label).alias("label"), value.cast(DoubleType()).alias("value"),
                        start.cast(DoubleType()).alias("start"))

    steps = F.array(
        step(1, "Baseline Inventory Cost", b, F.lit(0.0)),
        step(2, "Overstock Savings", -o, b),
        step(3, "Stockout Savings", -s, b - o),
        step(4, "Improved Inventory Cost", i, F.lit(0.0)),
    )
    return summary.select(F.inline(steps))


def impact_ctes() -> str:
    from restock.operators.inventory import POLICY_CTES

    return POLICY_CTES + """,
costs AS (
  SELECT p.product_id, p.region, p.model,
         p.safety_stock_units * CAST(p.unit_cost AS DOUBLE) * p.holding_rate AS overstock_cost,
         s.stockout_prob * 52.0 * (0.5 * p.avg_weekly_demand * p.lead_time_weeks)
           * CAST(c.unit_price AS DOUBLE) * CAST(c.margin_pct AS DOUBLE) AS stockout_cost
  FROM policies p JOIN stockout s ON p.product_id = s.product_id AND p.region = s.region AND p.model = s.model
  LEFT JOIN product_catalog c ON p.product_id = c.product_id
),
impact0 AS (
  SELECT b.product_id, b.region,
         b.overstock_cost AS overstock_cost_baseline, b.stockout_cost AS stockout_cost_baseline,
         b.overstock_cost + b.stockout_cost AS total_cost_baseline,
         i.overstock_cost AS overstock_cost_improved, i.stockout_cost AS stockout_cost_improved,
         i.overstock_cost + i.stockout_cost AS total_cost_improved
  FROM (SELECT * FROM costs WHERE model = 'Naive') b
  JOIN (SELECT * FROM costs WHERE model = 'Naive one-step') i ON b.product_id = i.product_id AND b.region = i.region
),
impact AS (
  SELECT *, total_cost_baseline - total_cost_improved AS savings,
         CASE WHEN total_cost_baseline IS NULL OR total_cost_improved IS NULL OR total_cost_baseline = 0 THEN 0.0
              ELSE (total_cost_baseline - total_cost_improved) * 100.0 / total_cost_baseline END AS savings_pct
  FROM impact0
),
isum AS (
  SELECT 'Naive' AS model_baseline, 'Naive one-step' AS model_improved,
         round_even(b, 0) AS total_cost_baseline, round_even(i, 0) AS total_cost_improved,
         round_even(b - i, 0) AS total_annual_savings,
         CASE WHEN b > 0 THEN round_even((b - i) * 100.0 / b, 1) ELSE 0.0 END AS savings_pct,
         round_even(ob - oi, 0) AS overstock_savings, round_even(sb - si, 0) AS stockout_savings
  FROM (SELECT sum(total_cost_baseline) AS b, sum(total_cost_improved) AS i,
               sum(overstock_cost_baseline) AS ob, sum(overstock_cost_improved) AS oi,
               sum(stockout_cost_baseline) AS sb, sum(stockout_cost_improved) AS si FROM impact)
)"""


IMPACT_CTES = impact_ctes()

IMPACT_BY_SERIES_SQL = f"WITH {IMPACT_CTES} SELECT * FROM impact"
IMPACT_SUMMARY_SQL = f"WITH {IMPACT_CTES} SELECT * FROM isum"
SAVINGS_WATERFALL_SQL = f"""WITH {IMPACT_CTES}
SELECT 1 AS step, 'Baseline Inventory Cost' AS label, total_cost_baseline AS value, 0.0 AS start FROM isum
UNION ALL SELECT 2, 'Overstock Savings', -overstock_savings, total_cost_baseline FROM isum
UNION ALL SELECT 3, 'Stockout Savings', -stockout_savings, total_cost_baseline - overstock_savings FROM isum
UNION ALL SELECT 4, 'Improved Inventory Cost', total_cost_improved, 0.0 FROM isum"""
