"""Demand rollups: weekly and monthly demand per product and region, series statistics.

The fact is aggregated by its own keys first and joined to the product dimension
afterwards, so the join sees one row per group instead of one per line. Spark's
partial aggregation collapses each map partition before the shuffle, which keeps
a product holding a large share of all lines from skewing any reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from restock.functions.columns import monday_week_number, month_start, pct_ratio_rounded, ratio_rounded, week_start
from restock.functions.sqltext import round_ratio, scaled
from restock.operators.cleaning import CLEANING_CTES

SERIES_KEYS = ("product_id", "region")

# What demand shows of a product.
NAME_COLUMNS = ("product_id", "product_name", "category")

WEEKLY_COLUMNS = (
    "week_start",
    "year",
    "week_num",
    "product_id",
    "product_name",
    "category",
    "region",
    "total_quantity",
    "total_revenue",
    "total_profit",
    "avg_discount_rate",
    "order_count",
    "late_delivery_pct",
)


def _money_sum(col: str) -> F.Column:
    return F.sum(col).cast(DecimalType(38, 2))


def line_sums() -> list[F.Column]:
    """Aggregates over order lines that demand is made of; all but the first day add up across deliveries."""
    return [
        F.min("order_date").alias("first_day"),
        F.sum("quantity").alias("quantity"),
        _money_sum("line_total").alias("revenue"),
        _money_sum("line_profit").alias("profit"),
        F.sum("discount_rate").alias("discount"),
        F.count("discount_rate").alias("discounts"),
        F.sum("unit_cost").alias("cost"),
        F.count("unit_cost").alias("costs"),
        F.sum("late_delivery_risk").alias("late"),
        F.count("order_date").alias("lines"),
    ]


def merged_sums(sums: DataFrame, keys: list[str]) -> DataFrame:
    """Sums of several deliveries as one row per group, with the last ``delivery`` that added to it."""
    added = [F.sum(c).alias(c) for c in sums.columns if c not in (*keys, "first_day", "delivery")]
    return sums.groupBy(*keys).agg(F.min("first_day").alias("first_day"), *added, F.max("delivery").alias("delivery"))


def weekly_from_sums(sums: DataFrame, products: DataFrame, *more: F.Column) -> DataFrame:
    """Weekly demand from the sums of each week, product and region and its number of ``orders``.

    ``more`` columns, worked out from the sums and the product's row, follow.
    """
    return sums.join(products, "product_id").select(
        "week_start",
        F.year("first_day").alias("year"),
        monday_week_number(F.col("first_day")).alias("week_num"),
        "product_id",
        "product_name",
        "category",
        "region",
        F.col("quantity").cast(LongType()).alias("total_quantity"),
        F.col("revenue").cast(DecimalType(38, 2)).alias("total_revenue"),
        F.col("profit").cast(DecimalType(38, 2)).alias("total_profit"),
        ratio_rounded(F.col("discount"), F.col("discounts"), 4, num_scale=4).alias("avg_discount_rate"),
        F.col("orders").alias("order_count"),
        pct_ratio_rounded(F.col("late"), F.col("lines"), 2).alias("late_delivery_pct"),
        *more,
    )


def monthly_from_sums(sums: DataFrame, products: DataFrame, *more: F.Column) -> DataFrame:
    """Monthly demand from the sums of each month, product and region, like ``weekly_from_sums``."""
    return sums.join(products, "product_id").select(
        F.year("first_day").alias("year"),
        F.month("first_day").alias("month"),
        "product_id",
        "product_name",
        "category",
        "region",
        F.col("quantity").cast(LongType()).alias("total_quantity"),
        F.col("revenue").cast(DecimalType(38, 2)).alias("total_revenue"),
        F.col("profit").cast(DecimalType(38, 2)).alias("total_profit"),
        ratio_rounded(F.col("cost"), F.col("costs"), 4, num_scale=2).alias("avg_unit_cost"),
        F.col("orders").alias("order_count"),
        *more,
    )


def _demand_sums(fact: DataFrame, period: str, start: F.Column) -> DataFrame:
    orders = F.count_distinct("order_id").alias("orders")
    return fact.withColumn(period, start).groupBy(period, "product_id", "region").agg(*line_sums(), orders)


def weekly_demand(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue, profit, discount, orders and late share per Monday week, product and region."""
    return weekly_from_sums(_demand_sums(fact, "week_start", week_start(F.col("order_date"))), products.select(*NAME_COLUMNS))


def monthly_demand(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue, profit, mean unit cost and distinct orders per month, product and region."""
    return monthly_from_sums(_demand_sums(fact, "month_start", month_start(F.col("order_date"))), products.select(*NAME_COLUMNS))


def spread_series(rows: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Hash-partition rows by series into a fixed number of partitions for a grouped map.

    Per-series model fits cost far more per row than a scan, so the few rows
    should still spread over every core. An explicit partition count is not
    merged by adaptive execution, and the grouping reuses this partitioning
    instead of shuffling again.
    """
    spark = rows.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return rows.repartition(n, *keys)


def series_demand_stats(weekly: DataFrame, target: str = "total_quantity") -> DataFrame:
    """Mean and sample deviation of weekly demand over each series' whole history."""
    return weekly.groupBy(*SERIES_KEYS).agg(
        F.avg(target).alias("avg_weekly_demand"),
        F.stddev_samp(target).alias("weekly_std"),
        F.count(F.lit(1)).alias("week_count"),
    )


def eligible_series(weekly: DataFrame, min_weeks: int = 20) -> DataFrame:
    """Weekly rows of the series with at least ``min_weeks`` rows; shorter series drop whole.

    The count is a window over the series, which holds one row per week however
    large the data grows.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(*SERIES_KEYS))
    return weekly.withColumn("_n", n).where(F.col("_n") >= min_weeks).drop("_n")


def dataset_profile(lines: DataFrame) -> DataFrame:
    """One-row profile of raw parsed order lines."""
    return lines.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("category").alias("n_categories"),
        F.count_distinct("product_id").alias("n_products"),
        F.count_distinct("region").alias("n_regions"),
        F.sum("sales").cast(DecimalType(38, 2)).alias("total_sales"),
    )


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, stacked into (table_name, row_count)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def demand_ctes(prefix: str = "") -> str:
    """DuckDB CTEs for weekly and monthly demand over the ``fact`` and ``products`` CTEs."""
    p = prefix
    return f"""
{p}weekly AS (
  SELECT CAST(date_trunc('week', f.order_date) AS DATE) AS week_start,
         CAST(year(min(f.order_date)) AS INTEGER) AS year,
         CAST(strftime(min(f.order_date), '%W') AS INTEGER) AS week_num,
         f.product_id, p.product_name, p.category, f.region,
         CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
         CAST(sum(f.line_total) AS DECIMAL(38,2)) AS total_revenue,
         CAST(sum(f.line_profit) AS DECIMAL(38,2)) AS total_profit,
         {round_ratio(scaled('sum(f.discount_rate)', 4), 'count(f.discount_rate) * 10000', 4)} AS avg_discount_rate,
         CAST(count(DISTINCT f.order_id) AS BIGINT) AS order_count,
         {round_ratio('100 * sum(f.late_delivery_risk)', 'count(*)', 2)} AS late_delivery_pct
  FROM {p}fact f JOIN {p}products p ON f.product_id = p.product_id
  GROUP BY 1, f.product_id, p.product_name, p.category, f.region
),
{p}monthly AS (
  SELECT CAST(year(f.order_date) AS INTEGER) AS year, CAST(month(f.order_date) AS INTEGER) AS month,
         f.product_id, p.product_name, p.category, f.region,
         CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
         CAST(sum(f.line_total) AS DECIMAL(38,2)) AS total_revenue,
         CAST(sum(f.line_profit) AS DECIMAL(38,2)) AS total_profit,
         {round_ratio(scaled('sum(f.unit_cost)', 2), 'count(f.unit_cost) * 100', 4)} AS avg_unit_cost,
         CAST(count(DISTINCT f.order_id) AS BIGINT) AS order_count
  FROM {p}fact f JOIN {p}products p ON f.product_id = p.product_id
  GROUP BY 1, 2, f.product_id, p.product_name, p.category, f.region
)"""


DEMAND_CTES = CLEANING_CTES + "," + demand_ctes()

WEEKLY_DEMAND_SQL = f"WITH {DEMAND_CTES} SELECT * FROM weekly"
MONTHLY_DEMAND_SQL = f"WITH {DEMAND_CTES} SELECT * FROM monthly"
SERIES_DEMAND_STATS_SQL = f"""WITH {DEMAND_CTES}
SELECT product_id, region, avg(total_quantity) AS avg_weekly_demand,
       stddev_samp(total_quantity) AS weekly_std, count(*) AS week_count
FROM weekly GROUP BY product_id, region"""
ELIGIBLE_SERIES_SQL = f"""WITH {DEMAND_CTES}
SELECT * EXCLUDE (n) FROM (SELECT *, count(*) OVER (PARTITION BY product_id, region) AS n FROM weekly)
WHERE n >= 20"""
DATASET_PROFILE_SQL = f"""WITH {CLEANING_CTES}
SELECT count(*) AS n_rows, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(DISTINCT category) AS n_categories, count(DISTINCT product_id) AS n_products,
       count(DISTINCT region) AS n_regions, CAST(sum(sales) AS DECIMAL(38,2)) AS total_sales
FROM parsed"""
