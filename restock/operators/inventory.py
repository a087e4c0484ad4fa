"""Stock policy per series and forecast model, as column arithmetic.

mu is mean weekly demand, sigma the forecast error deviation, L the lead time in
weeks, c the unit cost. Safety stock SS = z * sigma * sqrt(L), reorder point
mu * L + SS, yearly demand A = 52 mu, holding cost per unit H = c * holding rate,
EOQ = sqrt(2 A * order cost / H). Each step rounds half to even and later steps
use the rounded values.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType

from restock.config import DEFAULTS
from restock.functions.columns import half_even, normal_upper_tail
from restock.operators.baselines import NAIVE, NAIVE_ONE_STEP
from restock.operators.demand import SERIES_KEYS

# Share of mean demand used as error deviation when a model gives none, and the floor.
DEFAULT_SIGMA_SHARE = 0.25
MIN_SIGMA = 0.1
MIN_LEAD_WEEKS = 0.5

POLICY_INPUT_COLUMNS = ("product_id", "region", "model", "avg_weekly_demand", "residual_std", "unit_cost",
                        "lead_time_days_min", "lead_time_days_max", "lead_time_weeks")


def z_for_service_level(level: float) -> float:
    """Safety factor for a service level: the planners' table, else the normal quantile."""
    table = DEFAULTS.z_by_service_level
    return table[level] if level in table else NormalDist().inv_cdf(level)


def catalog_from_products(products: DataFrame) -> DataFrame:
    """Use the product dimension as catalog when no product master is given."""
    return products.select(
        "product_id", "unit_price", "unit_cost", "margin_pct",
        F.col("lead_time_min").alias("lead_time_days_min"), F.col("lead_time_max").alias("lead_time_days_max"),
    )


def policy_inputs(metrics: DataFrame, demand_stats: DataFrame, catalog: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """mu, sigma, unit cost and lead time per series and model."""
    mu = F.col("avg_weekly_demand")
    sigma = F.greatest(F.coalesce(F.col("residual_std"), mu * DEFAULT_SIGMA_SHARE), F.lit(MIN_SIGMA))
    lo, hi = F.col("lead_time_days_min"), F.col("lead_time_days_max")
    lead = F.when(lo.isNotNull() & hi.isNotNull(), F.greatest(F.lit(MIN_LEAD_WEEKS), (lo + hi) / 14.0))
    joined = (
        metrics.where(F.col("product_id") != "ALL")
        .select(*keys, "model", "residual_std")
        .join(demand_stats.select(*keys, "avg_weekly_demand"), list(keys), "left")
        .join(catalog.select("product_id", "unit_cost", "lead_time_days_min", "lead_time_days_max"), "product_id", "left")
    )
    return joined.select(
        *keys, "model", "avg_weekly_demand", sigma.alias("residual_std"),
        F.col("unit_cost").cast(DecimalType(12, 2)), "lead_time_days_min", "lead_time_days_max",
        lead.cast(DoubleType()).alias("lead_time_weeks"),
    )


def _nonneg(x: F.Column) -> F.Column:
    """max(0, x), keeping NULL as NULL."""
    return F.when(x.isNotNull(), F.greatest(x, F.lit(0.0)))


def inventory_policy(inputs: DataFrame, service_level: float = DEFAULTS.service_level,
                     holding_rate: float = DEFAULTS.holding_rate, order_cost: float = DEFAULTS.order_cost,
                     weeks_per_year: int = DEFAULTS.weeks_per_year) -> DataFrame:
    """Safety stock, reorder point, EOQ and yearly holding and ordering cost per row."""
    z = z_for_service_level(service_level)
    mu, sigma, lead = F.col("avg_weekly_demand"), F.col("residual_std"), F.col("lead_time_weeks")
    ss = half_even(_nonneg(F.lit(z) * sigma * F.sqrt(lead)), 1)
    out = inputs.withColumn("safety_stock_units", ss)
    out = out.withColumns(
        {
            "reorder_point_units": half_even(_nonneg(mu * lead + F.col("safety_stock_units")), 1),
            "annual_demand": mu * float(weeks_per_year),
            "_h": F.col("unit_cost").cast(DoubleType()) * holding_rate,
        }
    )
    a, h = F.col("annual_demand"), F.col("_h")
    eoq = F.when(a.isNull() | h.isNull(), None).when((a <= 0) | (h <= 0), 0.0).otherwise(
        half_even(F.sqrt(2.0 * a * order_cost / h), 1)
    )
    out = out.withColumn("eoq_units", eoq)
    e = F.col("eoq_units")
    out = out.withColumns(
        {
            "annual_holding_cost": half_even(F.col("safety_stock_units") * h, 2),
            "annual_order_cost": F.when(e.isNull() | (e == 0), 0.0).otherwise(half_even(a / e * order_cost, 2)),
        }
    )
    out = out.withColumns(
        {
            "total_annual_inventory_cost": half_even(F.col("annual_holding_cost") + F.col("annual_order_cost"), 2),
            "service_level": F.lit(float(service_level)),
            "holding_rate": F.lit(float(holding_rate)),
        }
    )
    return out.drop("_h")


def policy_comparison(policies: DataFrame, baseline: str = NAIVE, improved: str = NAIVE_ONE_STEP,
                      keys=SERIES_KEYS) -> DataFrame:
    """Baseline and improved policies side by side per series, with the yearly saving."""
    cols = ("safety_stock_units", "annual_holding_cost", "total_annual_inventory_cost", "residual_std")

    def side(model: str, suffix: str) -> DataFrame:
        return policies.where(F.col("model") == model).select(*keys, *[F.col(c).alias(f"{c}_{suffix}") for c in cols])

    both = side(baseline, "baseline").join(side(improved, "improved"), list(keys))
    b, i = F.col("total_annual_inventory_cost_baseline"), F.col("total_annual_inventory_cost_improved")
    both = both.withColumn("annual_savings", half_even(b - i, 2))
    pct = F.when(b.isNotNull() & (b != 0), half_even(F.col("annual_savings") * 100.0 / b, 1))
    return both.withColumn("savings_pct", pct)


def policy_summary(policies: DataFrame) -> DataFrame:
    """Series count, safety stock and yearly cost totals per model."""
    return policies.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_series"),
        F.sum("safety_stock_units").alias("total_safety_stock"),
        F.avg("safety_stock_units").alias("avg_safety_stock"),
        F.sum("annual_holding_cost").alias("total_holding_cost"),
        F.sum("annual_order_cost").alias("total_order_cost"),
        F.sum("total_annual_inventory_cost").alias("total_inventory_cost"),
    )


def stockout_probability_expr() -> F.Column:
    """1 - Phi(SS / (sigma sqrt L)); 0 when sigma or mean demand is not positive."""
    ss, sigma, lead, mu = (F.col(c) for c in ("safety_stock_units", "residual_std", "lead_time_weeks",
                                              "avg_weekly_demand"))
    any_null = ss.isNull() | sigma.isNull() | lead.isNull() | mu.isNull()
    return (
        F.when(any_null, None)
        .when((sigma <= 0) | (mu <= 0), 0.0)
        .otherwise(normal_upper_tail(ss / (sigma * F.sqrt(lead))))
    )


def stockout_probability(policies: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    return policies.select(*keys, "model", stockout_probability_expr().alias("stockout_prob"))


def _normal_tail_sql(z: str) -> str:
    t = f"(1.0 / (1.0 + 0.2316419 * abs({z})))"
    poly = (f"({t} * (0.319381530 + {t} * (-0.356563782 + {t} * (1.781477937 + {t} * (-1.821255978"
            f" + {t} * 1.330274429)))))")
    tail = f"(exp(-abs({z}) * abs({z}) / 2.0) / sqrt(2.0 * pi()) * {poly})"
    return f"(CASE WHEN {z} >= 0 THEN {tail} ELSE 1.0 - {tail} END)"


def policy_ctes() -> str:
    from restock.operators.evaluation import METRIC_CTES

    z = "1.645::DOUBLE"
    return METRIC_CTES + f""",
stats AS (SELECT product_id, region, avg(total_quantity) AS avg_weekly_demand FROM weekly GROUP BY product_id, region),
pinputs AS (
  SELECT m.product_id, m.region, m.model, s.avg_weekly_demand,
         greatest(coalesce(m.residual_std, s.avg_weekly_demand * 0.25), 0.1) AS residual_std,
         CAST(c.unit_cost AS DECIMAL(12,2)) AS unit_cost, c.lead_time_days_min, c.lead_time_days_max,
         CASE WHEN c.lead_time_days_min IS NOT NULL AND c.lead_time_days_max IS NOT NULL
              THEN greatest(0.5, (c.lead_time_days_min + c.lead_time_days_max) / 14.0::DOUBLE) END AS lead_time_weeks
  FROM metrics m LEFT JOIN stats s ON m.product_id = s.product_id AND m.region = s.region
  LEFT JOIN product_catalog c ON m.product_id = c.product_id
),
pol1 AS (
  SELECT *, round_even(CASE WHEN x IS NULL THEN NULL ELSE greatest(x, 0.0) END, 1) AS safety_stock_units
  FROM (SELECT *, {z} * residual_std * sqrt(lead_time_weeks) AS x FROM pinputs)
),
pol2 AS (
  SELECT *, round_even(CASE WHEN r IS NULL THEN NULL ELSE greatest(r, 0.0) END, 1) AS reorder_point_units,
         avg_weekly_demand * 52.0 AS annual_demand, CAST(unit_cost AS DOUBLE) * 0.2 AS h
  FROM (SELECT *, avg_weekly_demand * lead_time_weeks + safety_stock_units AS r FROM pol1)
),
pol3 AS (
  SELECT *, CASE WHEN annual_demand IS NULL OR h IS NULL THEN NULL WHEN annual_demand <= 0 OR h <= 0 THEN 0.0
                 ELSE round_even(sqrt(2.0 * annual_demand * 50.0 / h), 1) END AS eoq_units
  FROM pol2
),
pol4 AS (
  SELECT *, round_even(safety_stock_units * h, 2) AS annual_holding_cost,
         CASE WHEN eoq_units IS NULL OR eoq_units = 0 THEN 0.0
              ELSE round_even(annual_demand / eoq_units * 50.0, 2) END AS annual_order_cost
  FROM pol3
),
policies AS (
  SELECT product_id, region, model, avg_weekly_demand, residual_std, unit_cost, lead_time_days_min,
         lead_time_days_max, lead_time_weeks, safety_stock_units, reorder_point_units, annual_demand, eoq_units,
         annual_holding_cost, annual_order_cost,
         round_even(annual_holding_cost + annual_order_cost, 2) AS total_annual_inventory_cost,
         0.95::DOUBLE AS service_level, 0.2::DOUBLE AS holding_rate
  FROM pol4
),
stockout AS (
  SELECT product_id, region, model,
         CASE WHEN safety_stock_units IS NULL OR residual_std IS NULL OR lead_time_weeks IS NULL
                   OR avg_weekly_demand IS NULL THEN NULL
              WHEN residual_std <= 0 OR avg_weekly_demand <= 0 THEN 0.0
              ELSE {_normal_tail_sql('(safety_stock_units / (residual_std * sqrt(lead_time_weeks)))')} END
           AS stockout_prob
  FROM policies
),
cmp AS (
  SELECT b.product_id, b.region,
         b.safety_stock_units AS safety_stock_units_baseline, b.annual_holding_cost AS annual_holding_cost_baseline,
         b.total_annual_inventory_cost AS total_annual_inventory_cost_baseline,
         b.residual_std AS residual_std_baseline,
         i.safety_stock_units AS safety_stock_units_improved, i.annual_holding_cost AS annual_holding_cost_improved,
         i.total_annual_inventory_cost AS total_annual_inventory_cost_improved,
         i.residual_std AS residual_std_improved,
         round_even(b.total_annual_inventory_cost - i.total_annual_inventory_cost, 2) AS annual_savings
  FROM (SELECT * FROM policies WHERE model = 'Naive') b
  JOIN (SELECT * FROM policies WHERE model = 'Naive one-step') i ON b.product_id = i.product_id AND b.region = i.region
),
comparison AS (
  SELECT *, CASE WHEN total_annual_inventory_cost_baseline IS NULL OR total_annual_inventory_cost_baseline = 0
                 THEN NULL ELSE round_even(annual_savings * 100.0 / total_annual_inventory_cost_baseline, 1) END
              AS savings_pct
  FROM cmp
)"""


POLICY_CTES = policy_ctes()

POLICY_INPUTS_SQL = f"WITH {POLICY_CTES} SELECT * FROM pinputs"
INVENTORY_POLICY_SQL = f"WITH {POLICY_CTES} SELECT * FROM policies"
POLICY_COMPARISON_SQL = f"WITH {POLICY_CTES} SELECT * FROM comparison"
STOCKOUT_PROBABILITY_SQL = f"WITH {POLICY_CTES} SELECT * FROM stockout"
POLICY_SUMMARY_SQL = f"""WITH {POLICY_CTES}
SELECT model, count(*) AS n_series, sum(safety_stock_units) AS total_safety_stock,
       avg(safety_stock_units) AS avg_safety_stock, sum(annual_holding_cost) AS total_holding_cost,
       sum(annual_order_cost) AS total_order_cost, sum(total_annual_inventory_cost) AS total_inventory_cost
FROM policies GROUP BY model"""
