"""Stock decisions from demand alone: review the stock on hand, and choose a service level.

mu and sigma are mean and sample deviation of a series' weekly demand and L its lead time
in weeks. The formulas are column functions over unrounded values, so they also price
stock levels that come from elsewhere. A NULL input gives a NULL result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restock.config import DEFAULTS
from restock.functions.columns import normal_upper_tail
from restock.operators.demand import DEMAND_CTES
from restock.operators.impact import LOST_SALE_SHARE
from restock.operators.inventory import DEFAULT_SIGMA_SHARE, MIN_LEAD_WEEKS, MIN_SIGMA, z_for_service_level


def demand_deviation(std: Column, mu: Column) -> Column:
    """sigma: the sample deviation, a share of the mean where there is none, and never below a floor."""
    return F.greatest(F.coalesce(std, mu * DEFAULT_SIGMA_SHARE), F.lit(MIN_SIGMA))


def lead_weeks(days_min: Column, days_max: Column) -> Column:
    """L: the middle of the lead-time range in weeks, at least half a week."""
    weeks = (days_min + days_max) / 14.0
    return F.when(weeks.isNotNull(), F.greatest(weeks, F.lit(MIN_LEAD_WEEKS)))


def safety_stock(z: Column | float, sigma: Column, lead: Column) -> Column:
    """Units that cover demand above the mean during the lead time."""
    return z * sigma * F.sqrt(lead)


def reorder_point(mu: Column, lead: Column, safety: Column) -> Column:
    """Stock at which a new order is due."""
    return mu * lead + safety


def economic_order_quantity(mu: Column, unit_cost: Column, order_cost: float = DEFAULTS.order_cost,
                            holding_rate: float = DEFAULTS.holding_rate) -> Column:
    """Order size with the lowest yearly ordering and holding cost; 0 without demand or cost."""
    yearly = mu * float(DEFAULTS.weeks_per_year)
    size = F.sqrt(2.0 * yearly * order_cost / F.when(unit_cost > 0, unit_cost * holding_rate))
    return F.when(mu.isNull() | unit_cost.isNull(), None).when((mu <= 0) | (unit_cost <= 0), 0.0).otherwise(size)


def annual_overstock_cost(surplus: Column, unit_cost: Column, holding_rate: float = DEFAULTS.holding_rate) -> Column:
    """Yearly cost of holding ``surplus`` units."""
    return holding_rate * surplus * unit_cost


def annual_stockout_cost(probability: Column, mu: Column, lead: Column, unit_price: Column, margin: Column) -> Column:
    """Margin lost in a year when each weekly review runs out with ``probability``."""
    return probability * float(DEFAULTS.weeks_per_year) * LOST_SALE_SHARE * mu * lead * unit_price * margin


def stock_review(item_weeks: DataFrame, catalog: DataFrame, service_level: float = DEFAULTS.service_level) -> DataFrame:
    """One row per item: stock on hand, reorder point, order due now, and yearly risk costs.

    The stock on hand is that of the latest week that reports one.
    """
    counted = F.when(F.col("closing_stock").isNotNull(), F.col("week_start"))
    items = item_weeks.groupBy("item_id", "product_id", "region").agg(
        F.max_by("closing_stock", counted).alias("on_hand"), F.avg("total_quantity").alias("avg_weekly_demand"),
        F.stddev_samp("total_quantity").alias("std"))
    prices = [F.col(c).cast("double").alias(c) for c in ("unit_price", "unit_cost", "margin_pct")]
    lead_time = lead_weeks(F.col("lead_time_days_min"), F.col("lead_time_days_max")).alias("lead")
    mu, lead, stock, cost = (F.col(c) for c in ("avg_weekly_demand", "lead", "on_hand", "unit_cost"))
    sigma = demand_deviation(F.col("std"), mu)
    rows = items.join(catalog.select("product_id", *prices, lead_time), "product_id", "left").withColumn(
        "reorder_point", reorder_point(mu, lead, safety_stock(z_for_service_level(service_level), sigma, lead)))
    surplus = stock - mu * lead
    due = F.when(stock <= F.col("reorder_point"), 1.0).when(stock > F.col("reorder_point"), 0.0)
    empty = F.when(surplus.isNull(), None).when(mu <= 0, 0.0).otherwise(normal_upper_tail(surplus / (sigma * F.sqrt(lead))))
    held = F.when(surplus.isNotNull(), F.greatest(surplus, F.lit(0.0)))
    return rows.withColumn("stockout_prob", empty).select(
        "item_id", "product_id", "region", "on_hand", "avg_weekly_demand", "reorder_point",
        (due * economic_order_quantity(mu, cost)).alias("order_quantity"),
        annual_overstock_cost(held, cost).alias("overstock_cost"), "stockout_prob",
        annual_stockout_cost(F.col("stockout_prob"), mu, lead, F.col("unit_price"), F.col("margin_pct")).alias("stockout_cost"))


def service_level_costs(demand_stats: DataFrame, products: DataFrame,
                        levels: tuple[float, ...] = tuple(DEFAULTS.z_by_service_level)) -> DataFrame:
    """Yearly overstock and stockout cost of every service level per category, the cheapest marked."""
    options = F.array(*[F.struct(F.lit(level).alias("service_level"), F.lit(z).alias("z"),
                                 F.round(normal_upper_tail(F.lit(z)), 6).alias("stockout_prob"))
                        for level in levels for z in [z_for_service_level(level)]])
    mu, lead, cost = F.col("avg_weekly_demand"), F.col("lead"), F.col("unit_cost").cast("double")
    sigma = demand_deviation(F.col("weekly_std"), mu)
    series = demand_stats.join(products, "product_id").withColumn(
        "lead", lead_weeks(F.col("lead_time_min"), F.col("lead_time_max"))).select("*", F.inline(options))
    safety = safety_stock(F.col("z"), sigma, lead)
    missed = annual_stockout_cost(F.col("stockout_prob"), mu, lead, F.col("unit_price").cast("double"),
                                  F.col("margin_pct").cast("double"))
    costs = series.groupBy("category", "service_level").agg(
        F.count("*").alias("series_count"), F.sum(safety).alias("safety_stock_units"),
        F.sum(annual_overstock_cost(safety, cost)).alias("overstock_cost"), F.sum(missed).alias("stockout_cost"))
    # A category has one row per level here.
    order = Window.partitionBy("category").orderBy("total_cost", "service_level")
    return costs.withColumn("total_cost", F.col("overstock_cost") + F.col("stockout_cost")).withColumn(
        "is_cheapest", F.row_number().over(order) == 1)


STOCK_REVIEW_SQL = """WITH items AS (
  SELECT item_id, product_id, region, arg_max(closing_stock, week_start) FILTER (closing_stock IS NOT NULL) AS on_hand,
         avg(total_quantity) AS mu, greatest(coalesce(stddev_samp(total_quantity), 0.25 * avg(total_quantity)), 0.1) AS sigma
  FROM item_weeks GROUP BY item_id, product_id, region
),
priced AS (
  SELECT i.*, c.unit_price::DOUBLE AS price, c.unit_cost::DOUBLE AS cost, c.margin_pct::DOUBLE AS margin,
         CASE WHEN c.lead_time_days_min + c.lead_time_days_max IS NOT NULL
              THEN greatest(0.5, (c.lead_time_days_min + c.lead_time_days_max) / 14.0::DOUBLE) END AS lead_weeks
  FROM items i LEFT JOIN product_catalog c ON i.product_id = c.product_id
)
SELECT item_id, product_id, region, on_hand, mu AS avg_weekly_demand,
       mu * lead_weeks + 1.645::DOUBLE * sigma * sqrt(lead_weeks) AS reorder_point,
       CASE WHEN on_hand IS NULL OR lead_weeks IS NULL OR cost IS NULL THEN NULL
            WHEN on_hand <= mu * lead_weeks + 1.645::DOUBLE * sigma * sqrt(lead_weeks) AND mu > 0 AND cost > 0
            THEN sqrt(2 * 52 * mu * 50 / (0.2::DOUBLE * cost)) ELSE 0 END AS order_quantity,
       CASE WHEN on_hand IS NULL OR lead_weeks IS NULL THEN NULL
            ELSE 0.2::DOUBLE * cost * greatest(0, on_hand - mu * lead_weeks) END AS overstock_cost
FROM priced"""

SERVICE_LEVEL_COSTS_SQL = f"""WITH {DEMAND_CTES},
stats AS (
  SELECT product_id, region, avg(total_quantity) AS mu,
         greatest(coalesce(stddev_samp(total_quantity), 0.25 * avg(total_quantity)), 0.1) AS sigma
  FROM weekly GROUP BY product_id, region
),
levels(service_level, z, p) AS (VALUES (0.90::DOUBLE, 1.28::DOUBLE, 0.100273::DOUBLE), (0.95, 1.645, 0.049985),
                                       (0.98, 2.054, 0.019988), (0.99, 2.326, 0.010009)),
series AS (
  SELECT d.*, s.mu, v.*, greatest(0.5, (d.lead_time_min + d.lead_time_max) / 14.0::DOUBLE) AS lead_weeks,
         v.z * s.sigma * sqrt(greatest(0.5, (d.lead_time_min + d.lead_time_max) / 14.0::DOUBLE)) AS safety
  FROM stats s JOIN products d ON s.product_id = d.product_id CROSS JOIN levels v
),
costs AS (
  SELECT category, service_level, count(*) AS series_count, sum(safety) AS safety_stock_units,
         sum(0.2::DOUBLE * safety * unit_cost::DOUBLE) AS overstock_cost,
         sum(p * 26 * mu * lead_weeks * unit_price::DOUBLE * margin_pct::DOUBLE) AS stockout_cost
  FROM series GROUP BY category, service_level
)
SELECT *, overstock_cost + stockout_cost AS total_cost,
       row_number() OVER (PARTITION BY category ORDER BY overstock_cost + stockout_cost, service_level) = 1 AS is_cheapest
FROM costs"""
