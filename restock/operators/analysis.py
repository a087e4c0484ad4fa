"""The eight business queries over the fact, the rollups and the product dimension.

Queries that group by a product attribute first aggregate the fact by product
(and the other keys), then join the dimension and aggregate again: the join then
touches one row per product and key instead of every line.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType

from restock.functions.columns import decimal_ratio_rounded, pct_ratio_rounded, ratio_rounded
from restock.functions.sqltext import round_ratio, scaled
from restock.operators.demand import DEMAND_CTES


def _by_product(fact: DataFrame, products: DataFrame, keys: list[str]) -> DataFrame:
    """Money and unit sums per product and ``keys``, joined to product name and category."""
    sums = fact.groupBy("product_id", *keys).agg(
        F.sum("line_total").alias("rev"),
        F.sum("line_profit").alias("prof"),
        F.sum("quantity").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )
    return sums.join(products.select("product_id", "product_name", "category"), "product_id")


def top_products_by_revenue(fact: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The n products with the highest revenue, with units and revenue-weighted margin %."""
    per = _by_product(fact, products, [])
    return per.select(
        "product_id",
        "product_name",
        "category",
        F.col("rev").cast(DecimalType(38, 2)).alias("total_revenue"),
        F.col("units").cast(LongType()).alias("total_units_sold"),
        decimal_ratio_rounded(F.col("prof") * 100, F.col("rev"), 1, 2, 2).alias("avg_margin_pct"),
    ).orderBy(F.desc("total_revenue"), F.asc("product_id")).limit(n)


def revenue_by_region_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, profit and units for every region and dimension category."""
    per = _by_product(fact, products, ["region"])
    return per.groupBy("region", "category").agg(
        F.sum("rev").cast(DecimalType(38, 2)).alias("total_revenue"),
        F.sum("prof").cast(DecimalType(38, 2)).alias("total_profit"),
        F.sum("units").cast(LongType()).alias("total_units"),
    )


def demand_volatility(weekly: DataFrame) -> DataFrame:
    """Spread of weekly demand per product over all its region-weeks."""
    y = "total_quantity"
    g = weekly.groupBy("product_id").agg(
        F.min("product_name").alias("product_name"),
        F.min("category").alias("category"),
        F.count(F.lit(1)).alias("week_count"),
        F.sum(y).alias("_sum"),
        F.max(y).alias("max_weekly_demand"),
        F.min(y).alias("min_weekly_demand"),
    )
    return g.select(
        "product_id",
        "product_name",
        "category",
        "week_count",
        ratio_rounded(F.col("_sum"), F.col("week_count"), 1).alias("avg_weekly_demand"),
        F.col("max_weekly_demand").cast(LongType()),
        F.col("min_weekly_demand").cast(LongType()),
        decimal_ratio_rounded(
            (F.col("max_weekly_demand") - F.col("min_weekly_demand")) * F.col("week_count"), F.col("_sum"), 3
        ).alias("demand_range_ratio"),
    )


def late_delivery_rates(fact: DataFrame) -> DataFrame:
    """Late share and mean actual and promised days per region and shipping mode."""
    g = fact.groupBy("region", "shipping_mode").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum("late_delivery_risk").alias("_late"),
        F.sum("days_for_shipping_real").alias("_real"),
        F.count("days_for_shipping_real").alias("_n_real"),
        F.sum("days_for_shipment_scheduled").alias("_sched"),
        F.count("days_for_shipment_scheduled").alias("_n_sched"),
    )
    return g.select(
        "region",
        "shipping_mode",
        "shipments",
        pct_ratio_rounded(F.col("_late"), F.col("shipments"), 1).alias("late_pct"),
        ratio_rounded(F.col("_real"), F.col("_n_real"), 1).alias("avg_actual_days"),
        ratio_rounded(F.col("_sched"), F.col("_n_sched"), 1).alias("avg_scheduled_days"),
    )


def segment_margins(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Margin %, profit, revenue and lines per dimension category and customer segment."""
    per = _by_product(fact, products, ["customer_segment"])
    g = per.groupBy("category", "customer_segment").agg(
        F.sum("prof").alias("_p"), F.sum("rev").alias("_r"), F.sum("lines").alias("order_lines")
    )
    return g.select(
        "category",
        "customer_segment",
        decimal_ratio_rounded(F.col("_p") * 100, F.col("_r"), 1, 2, 2).alias("margin_pct"),
        F.col("_p").cast(DecimalType(38, 2)).alias("total_profit"),
        F.col("_r").cast(DecimalType(38, 2)).alias("total_revenue"),
        F.col("order_lines").cast(LongType()),
    )


def revenue_mom(monthly: DataFrame) -> DataFrame:
    """Revenue per month, the previous present month's revenue and growth %.

    The window has no partition key, but its input holds one row per calendar
    month, so it stays tiny however large the data grows.
    """
    m = monthly.groupBy("year", "month").agg(F.sum("total_revenue").alias("_s"))
    prev = F.lag("_s").over(Window.orderBy("year", "month"))
    m = m.withColumn("_prev", prev)
    return m.select(
        "year",
        "month",
        F.round("_s", 0).cast(DecimalType(38, 0)).alias("monthly_revenue"),
        F.round("_prev", 0).cast(DecimalType(38, 0)).alias("prev_month_revenue"),
        decimal_ratio_rounded((F.col("_s") - F.col("_prev")) * 100, F.col("_prev"), 1, 2, 2).alias("mom_growth_pct"),
    )


def rolling_category_demand(weekly: DataFrame, rows: int = 12) -> DataFrame:
    """Units per category and week, with their sum over this and the 11 previous weekly rows."""
    g = weekly.groupBy("week_start", "category").agg(F.sum("total_quantity").cast(LongType()).alias("weekly_units"))
    w = Window.partitionBy("category").orderBy("week_start").rowsBetween(-(rows - 1), 0)
    return g.withColumn("rolling_12w_units", F.sum("weekly_units").over(w).cast(LongType()))


# Discount buckets by capped discount rate, in their display labels.
DISCOUNT_BUCKETS = ("0% (no discount)", "1-5%", "6-10%", "11-20%", ">20%")


def discount_bucket(d: F.Column) -> F.Column:
    return (
        F.when(d == 0, DISCOUNT_BUCKETS[0])
        .when(d <= 0.05, DISCOUNT_BUCKETS[1])
        .when(d <= 0.10, DISCOUNT_BUCKETS[2])
        .when(d <= 0.20, DISCOUNT_BUCKETS[3])
        .otherwise(DISCOUNT_BUCKETS[4])
    )


def discount_bucket_margins(fact: DataFrame) -> DataFrame:
    """Lines, mean profit ratio %, profit and revenue per discount bucket."""
    g = fact.groupBy(discount_bucket(F.col("discount_rate")).alias("discount_bucket")).agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.sum("profit_ratio").alias("_pr"),
        F.count("profit_ratio").alias("_npr"),
        F.sum("line_profit").alias("_p"),
        F.sum("line_total").alias("_r"),
    )
    return g.select(
        "discount_bucket",
        "order_lines",
        ratio_rounded(F.col("_pr") * 100, F.col("_npr"), 1, num_scale=4).alias("avg_profit_margin_pct"),
        F.round("_p", 0).cast(DecimalType(38, 0)).alias("total_profit"),
        F.round("_r", 0).cast(DecimalType(38, 0)).alias("total_revenue"),
    )


def top_products_by_volume(weekly: DataFrame, n: int = 20) -> DataFrame:
    """The n products with the most units over all regions and weeks, ranked from 1.

    ``orderBy().limit()`` is a distributed top-k; only the n winners are ranked.
    """
    totals = weekly.groupBy("product_id").agg(F.sum("total_quantity").cast(LongType()).alias("total_units"))
    top = totals.orderBy(F.desc("total_units"), F.asc("product_id")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("total_units"), F.asc("product_id")))
    return top.withColumn("rank", rank.cast(IntegerType()))


# Labels of the eight business queries, as callers name them.
QUERY_LABELS = (
    "q1:_top_10_skus_by_total_revenue",
    "q2:_revenue_by_region_and_category",
    "q3:_weekly_demand_volatility_per_sku_(used_for_safety_stock_sizing)",
    "q4:_late_delivery_rate_by_shipping_mode_and_region",
    "q5:_profit_margin_by_category_and_customer_segment",
    "q6:_month-over-month_revenue_trend_using_lag_window_function",
    "q7:_running_12-week_cumulative_demand_per_category",
    "q8:_discount_rate_impact_on_profit_margins",
)


def business_queries() -> dict[str, Callable[[dict[str, DataFrame]], DataFrame]]:
    """Label -> query over the tables {'fact', 'products', 'weekly', 'monthly'}."""
    runners = (
        lambda t: top_products_by_revenue(t["fact"], t["products"]),
        lambda t: revenue_by_region_category(t["fact"], t["products"]),
        lambda t: demand_volatility(t["weekly"]),
        lambda t: late_delivery_rates(t["fact"]),
        lambda t: segment_margins(t["fact"], t["products"]),
        lambda t: revenue_mom(t["monthly"]),
        lambda t: rolling_category_demand(t["weekly"]),
        lambda t: discount_bucket_margins(t["fact"]),
    )
    return dict(zip(QUERY_LABELS, runners))


def analysis_query_by_label(tables: dict[str, DataFrame], label: str) -> DataFrame | None:
    """Run the business query with this label; None when the label is unknown."""
    runner = business_queries().get(label)
    return runner(tables) if runner else None


_MARGIN = round_ratio(f"{scaled('sum(f.line_profit)', 2)} * 100", scaled("sum(f.line_total)", 2), 1)

TOP_PRODUCTS_BY_REVENUE_SQL = f"""WITH {DEMAND_CTES}
SELECT f.product_id, p.product_name, p.category,
       CAST(sum(f.line_total) AS DECIMAL(38,2)) AS total_revenue,
       CAST(sum(f.quantity) AS BIGINT) AS total_units_sold, {_MARGIN} AS avg_margin_pct
FROM fact f JOIN products p ON f.product_id = p.product_id
GROUP BY f.product_id, p.product_name, p.category
ORDER BY total_revenue DESC, f.product_id LIMIT 10"""

REVENUE_BY_REGION_CATEGORY_SQL = f"""WITH {DEMAND_CTES}
SELECT f.region, p.category, CAST(sum(f.line_total) AS DECIMAL(38,2)) AS total_revenue,
       CAST(sum(f.line_profit) AS DECIMAL(38,2)) AS total_profit, CAST(sum(f.quantity) AS BIGINT) AS total_units
FROM fact f JOIN products p ON f.product_id = p.product_id
GROUP BY f.region, p.category"""

DEMAND_VOLATILITY_SQL = f"""WITH {DEMAND_CTES}
SELECT product_id, min(product_name) AS product_name, min(category) AS category,
       count(*) AS week_count,
       {round_ratio('sum(total_quantity)', 'count(*)', 1)} AS avg_weekly_demand,
       max(total_quantity) AS max_weekly_demand, min(total_quantity) AS min_weekly_demand,
       {round_ratio('(max(total_quantity) - min(total_quantity)) * count(*)', 'sum(total_quantity)', 3)}
         AS demand_range_ratio
FROM weekly GROUP BY product_id"""

LATE_DELIVERY_RATES_SQL = f"""WITH {DEMAND_CTES}
SELECT region, shipping_mode, count(*) AS shipments,
       {round_ratio('100 * sum(late_delivery_risk)', 'count(*)', 1)} AS late_pct,
       {round_ratio('sum(days_for_shipping_real)', 'count(days_for_shipping_real)', 1)} AS avg_actual_days,
       {round_ratio('sum(days_for_shipment_scheduled)', 'count(days_for_shipment_scheduled)', 1)}
         AS avg_scheduled_days
FROM fact GROUP BY region, shipping_mode"""

SEGMENT_MARGINS_SQL = f"""WITH {DEMAND_CTES}
SELECT p.category, f.customer_segment, {_MARGIN} AS margin_pct,
       CAST(sum(f.line_profit) AS DECIMAL(38,2)) AS total_profit,
       CAST(sum(f.line_total) AS DECIMAL(38,2)) AS total_revenue, count(*) AS order_lines
FROM fact f JOIN products p ON f.product_id = p.product_id
GROUP BY p.category, f.customer_segment"""

REVENUE_MOM_SQL = f"""WITH {DEMAND_CTES},
m AS (SELECT year, month, sum(total_revenue) AS s FROM monthly GROUP BY year, month),
l AS (SELECT *, lag(s) OVER (ORDER BY year, month) AS prev FROM m)
SELECT year, month, CAST(round(s, 0) AS DECIMAL(38,0)) AS monthly_revenue,
       CAST(round(prev, 0) AS DECIMAL(38,0)) AS prev_month_revenue,
       {round_ratio(f"{scaled('s - prev', 2)} * 100", scaled('prev', 2), 1)} AS mom_growth_pct
FROM l"""

ROLLING_CATEGORY_DEMAND_SQL = f"""WITH {DEMAND_CTES},
g AS (SELECT week_start, category, CAST(sum(total_quantity) AS BIGINT) AS weekly_units
      FROM weekly GROUP BY week_start, category)
SELECT week_start, category, weekly_units,
       CAST(sum(weekly_units) OVER (PARTITION BY category ORDER BY week_start
            ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_12w_units
FROM g"""

DISCOUNT_BUCKET_MARGINS_SQL = f"""WITH {DEMAND_CTES},
b AS (SELECT *, CASE WHEN discount_rate = 0 THEN '0% (no discount)' WHEN discount_rate <= 0.05 THEN '1-5%'
                     WHEN discount_rate <= 0.10 THEN '6-10%' WHEN discount_rate <= 0.20 THEN '11-20%'
                     ELSE '>20%' END AS discount_bucket FROM fact)
SELECT discount_bucket, count(*) AS order_lines,
       {round_ratio(scaled('100 * sum(profit_ratio)', 4), 'count(profit_ratio) * 10000', 1)}
         AS avg_profit_margin_pct,
       CAST(round(sum(line_profit), 0) AS DECIMAL(38,0)) AS total_profit,
       CAST(round(sum(line_total), 0) AS DECIMAL(38,0)) AS total_revenue
FROM b GROUP BY discount_bucket"""

TOP_PRODUCTS_BY_VOLUME_SQL = f"""WITH {DEMAND_CTES},
t AS (SELECT product_id, CAST(sum(total_quantity) AS BIGINT) AS total_units FROM weekly GROUP BY product_id)
SELECT product_id, total_units,
       CAST(row_number() OVER (ORDER BY total_units DESC, product_id) AS INTEGER) AS rank
FROM t QUALIFY rank <= 20"""
