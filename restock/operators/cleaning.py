"""Cleaning: valid order lines, one line per id, the order-line fact and dimensions.

The first-row rules are combined map-side before any shuffle: the first
delivery of a line is ``row_number() = 1`` over the line id, which Spark plans
with a partial group limit per map partition, and the first row of a product or
market is a ``min_by`` aggregation with partial aggregation. A product or a group
of copies holding a large share of all rows therefore never lands whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from restock.functions.columns import round_half_away

# Columns that must be present for a line to enter the fact.
REQUIRED_FOR_FACT = (
    "order_date",
    "order_id",
    "product_id",
    "order_status",
    "shipping_mode",
    "order_item_discount_rate",
    "region",
    "market",
    "customer_segment",
)

# Highest discount the fact accepts; larger rates are capped.
DISCOUNT_CAP = "0.5"

# Supplier lead time in days (min, max) by exact category text; others get the default.
LEAD_DAYS_BY_CATEGORY = {
    "Electronics": (7, 21),
    "Office Supplies": (3, 10),
    "Furniture": (10, 30),
    "Clothing": (5, 14),
    "Sports": (4, 12),
}
DEFAULT_LEAD_DAYS = (7, 14)

FACT_COLUMNS = (
    "order_item_id",
    "order_id",
    "order_date",
    "shipping_date",
    "order_status",
    "shipping_mode",
    "days_for_shipping_real",
    "days_for_shipment_scheduled",
    "late_delivery_risk",
    "product_id",
    "quantity",
    "unit_price",
    "unit_cost",
    "discount_rate",
    "sale_price",
    "line_total",
    "line_profit",
    "profit_ratio",
    "region",
    "market",
    "customer_segment",
)

PRODUCT_COLUMNS = (
    "product_id",
    "product_name",
    "category",
    "unit_price",
    "unit_cost",
    "margin_pct",
    "lead_time_min",
    "lead_time_max",
)


def order_calendar(lines: DataFrame) -> DataFrame:
    """Calendar year, month, ISO week and weekday (Monday = 0) of each parsed order date."""
    d = F.col("order_date")
    return lines.select(
        "order_item_id",
        "loaded_at",
        "order_date",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.weekofyear(d).alias("week"),
        F.weekday(d).alias("day_of_week"),
    )


def validity_condition() -> Column:
    cond = F.lit(True)
    for name in REQUIRED_FOR_FACT:
        cond = cond & F.col(name).isNotNull()
    for name in ("order_item_quantity", "unit_price", "unit_cost"):
        cond = cond & (F.col(name) > 0)
    # Status is compared exactly as delivered: only 'Cancelled' is excluded.
    return cond & (F.col("order_status") != F.lit("Cancelled"))


def valid_order_lines(lines: DataFrame) -> DataFrame:
    """Lines that can enter the fact; kept rows are returned unchanged."""
    return lines.where(validity_condition())


def first_row_by(df: DataFrame, key: str | list[str], order: list[str], columns: list[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` values.

    Expressed as ``min_by`` over a struct so Spark pre-aggregates on the map side.
    Rows tied on the whole ordering must be interchangeable.
    """
    keys = [key] if isinstance(key, str) else list(key)
    values = [c for c in columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order])
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*values), ordering).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in values]).select(*columns)


def dedupe_order_lines(valid: DataFrame) -> DataFrame:
    """One row per order_item_id: its earliest valid delivery by loaded_at.

    ``row_number() = 1`` lets Spark insert a partial group limit before the
    shuffle, so copies of a line collapse map-side, and lets Catalyst prune every
    column a later query does not read.
    """
    first = Window.partitionBy("order_item_id").orderBy("loaded_at")
    return valid.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") == 1).drop("_rn")


def fact_from_deduped(deduped: DataFrame) -> DataFrame:
    """The 21-column fact: capped discount, recomputed sale price, revenue and profit."""
    d = F.least(F.col("order_item_discount_rate"), F.lit(DISCOUNT_CAP).cast(DecimalType(6, 4)))
    qty = F.col("order_item_quantity").cast(DecimalType(20, 0))
    price = F.col("unit_price") * (F.lit(1).cast(DecimalType(1, 0)) - d)
    return deduped.select(
        "order_item_id",
        "order_id",
        "order_date",
        "shipping_date",
        "order_status",
        "shipping_mode",
        "days_for_shipping_real",
        "days_for_shipment_scheduled",
        F.coalesce(F.col("late_delivery_risk"), F.lit(0)).cast(IntegerType()).alias("late_delivery_risk"),
        "product_id",
        F.col("order_item_quantity").alias("quantity"),
        "unit_price",
        "unit_cost",
        d.cast(DecimalType(6, 4)).alias("discount_rate"),
        round_half_away(price, 4).cast(DecimalType(18, 4)).alias("sale_price"),
        round_half_away(price * qty, 2).cast(DecimalType(18, 2)).alias("line_total"),
        round_half_away((price - F.col("unit_cost")) * qty, 2).cast(DecimalType(18, 2)).alias("line_profit"),
        F.col("order_item_profit_ratio").alias("profit_ratio"),
        "region",
        "market",
        "customer_segment",
    )


# Order-line columns the fact is built from; the rest are dropped before de-duplication.
FACT_INPUT_COLUMNS = (
    "order_item_id",
    "order_id",
    "order_date",
    "shipping_date",
    "order_status",
    "shipping_mode",
    "days_for_shipping_real",
    "days_for_shipment_scheduled",
    "late_delivery_risk",
    "product_id",
    "unit_price",
    "unit_cost",
    "order_item_quantity",
    "order_item_discount_rate",
    "order_item_profit_ratio",
    "region",
    "market",
    "customer_segment",
    "loaded_at",
)


def fact_order_lines(lines: DataFrame) -> DataFrame:
    """Parsed order lines -> cleaned fact, one row per order_item_id.

    Only the columns the fact needs are carried through de-duplication, so the
    scan reads just those.
    """
    valid = valid_order_lines(lines).select(*FACT_INPUT_COLUMNS)
    return fact_from_deduped(dedupe_order_lines(valid))


def _lead_days(index: int) -> Column:
    expr = None
    for category, days in LEAD_DAYS_BY_CATEGORY.items():
        branch = F.col("category") == F.lit(category)
        expr = F.when(branch, F.lit(days[index])) if expr is None else expr.when(branch, F.lit(days[index]))
    return expr.otherwise(F.lit(DEFAULT_LEAD_DAYS[index])).cast(IntegerType())


def dim_products(lines: DataFrame) -> DataFrame:
    """Product dimension: each product's first qualifying line, plus lead days by category.

    Every line counts, cancelled or otherwise invalid ones included, when its
    product id, name, category and margin are present and price and cost positive.
    """
    qualifying = lines.where(
        F.col("product_id").isNotNull()
        & F.col("product_name").isNotNull()
        & F.col("category").isNotNull()
        & F.col("margin_pct").isNotNull()
        & (F.col("unit_price") > 0)
        & (F.col("unit_cost") > 0)
    )
    first = first_row_by(
        qualifying,
        "product_id",
        ["loaded_at", "order_item_id"],
        ["product_id", "product_name", "category", "unit_price", "unit_cost", "margin_pct"],
    )
    return first.withColumns({"lead_time_min": _lead_days(0), "lead_time_max": _lead_days(1)})


def dim_geography(lines: DataFrame) -> DataFrame:
    """Market -> region: the region of each market's first line that names both."""
    return first_row_by(
        lines.where(F.col("market").isNotNull() & F.col("region").isNotNull()),
        "market",
        ["loaded_at", "order_item_id"],
        ["market", "region"],
    )


def cleaning_ctes(source: str = "order_lines", prefix: str = "") -> str:
    """DuckDB CTEs from a raw order-line view to parsed, valid, deduped, fact and dimensions."""
    p = prefix

    def parse(col: str) -> str:
        return (
            f"CAST(try_strptime(NULLIF(regexp_extract({col}, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})([ T].*)?$', 1), ''),"
            f" '%Y-%m-%d') AS DATE)"
        )

    required = " AND ".join(f"{c} IS NOT NULL" for c in REQUIRED_FOR_FACT)
    lead_min = " ".join(f"WHEN '{c}' THEN {d[0]}" for c, d in LEAD_DAYS_BY_CATEGORY.items())
    lead_max = " ".join(f"WHEN '{c}' THEN {d[1]}" for c, d in LEAD_DAYS_BY_CATEGORY.items())
    return f"""
{p}parsed AS (
  SELECT * REPLACE ({parse('order_date')} AS order_date, {parse('shipping_date')} AS shipping_date)
  FROM {source}
),
{p}valid AS (
  SELECT * FROM {p}parsed
  WHERE {required}
    AND order_item_quantity > 0 AND unit_price > 0 AND unit_cost > 0
    AND order_status <> 'Cancelled'
),
{p}deduped AS (
  SELECT * FROM {p}valid
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY loaded_at) = 1
),
{p}fact AS (
  SELECT order_item_id, order_id, order_date, shipping_date, order_status, shipping_mode,
         days_for_shipping_real, days_for_shipment_scheduled,
         CAST(COALESCE(late_delivery_risk, 0) AS INTEGER) AS late_delivery_risk,
         product_id, order_item_quantity AS quantity, unit_price, unit_cost,
         CAST(d AS DECIMAL(6,4)) AS discount_rate,
         CAST(round(unit_price * (1 - d), 4) AS DECIMAL(18,4)) AS sale_price,
         CAST(round(unit_price * (1 - d) * order_item_quantity, 2) AS DECIMAL(18,2)) AS line_total,
         CAST(round((unit_price * (1 - d) - unit_cost) * order_item_quantity, 2) AS DECIMAL(18,2)) AS line_profit,
         order_item_profit_ratio AS profit_ratio, region, market, customer_segment
  FROM (SELECT *, LEAST(order_item_discount_rate, CAST(0.5 AS DECIMAL(6,4))) AS d FROM {p}deduped)
),
{p}products AS (
  SELECT product_id, product_name, category, unit_price, unit_cost, margin_pct,
         CAST(CASE category {lead_min} ELSE {DEFAULT_LEAD_DAYS[0]} END AS INTEGER) AS lead_time_min,
         CAST(CASE category {lead_max} ELSE {DEFAULT_LEAD_DAYS[1]} END AS INTEGER) AS lead_time_max
  FROM {p}parsed
  WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL
    AND margin_pct IS NOT NULL AND unit_price > 0 AND unit_cost > 0
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY loaded_at, order_item_id) = 1
),
{p}geography AS (
  SELECT market, region FROM {p}parsed
  WHERE market IS NOT NULL AND region IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY market ORDER BY loaded_at, order_item_id) = 1
)"""


CLEANING_CTES = cleaning_ctes()

SCAN_ORDER_LINES_SQL = f"WITH {CLEANING_CTES} SELECT * FROM parsed"
ORDER_CALENDAR_SQL = f"""WITH {CLEANING_CTES}
SELECT order_item_id, loaded_at, order_date,
       CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(weekofyear(order_date) AS INTEGER) AS week, CAST(isodow(order_date) - 1 AS INTEGER) AS day_of_week
FROM parsed"""
VALID_ORDER_LINES_SQL = f"WITH {CLEANING_CTES} SELECT * FROM valid"
DEDUPE_ORDER_LINES_SQL = f"WITH {CLEANING_CTES} SELECT * FROM deduped"
FACT_ORDER_LINES_SQL = f"WITH {CLEANING_CTES} SELECT * FROM fact"
DIM_PRODUCTS_SQL = f"WITH {CLEANING_CTES} SELECT * FROM products"
DIM_GEOGRAPHY_SQL = f"WITH {CLEANING_CTES} SELECT * FROM geography"
