"""Declared schemas of the raw inputs."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(fields: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Order lines as the shop system exports them; dates are still text here.
ORDER_LINE_SCHEMA = _struct(
    [
        ("order_id", LongType()),
        ("order_item_id", LongType()),
        ("order_date", StringType()),
        ("shipping_date", StringType()),
        ("order_status", StringType()),
        ("shipping_mode", StringType()),
        ("days_for_shipping_real", IntegerType()),
        ("days_for_shipment_scheduled", IntegerType()),
        ("late_delivery_risk", IntegerType()),
        ("product_id", StringType()),
        ("product_name", StringType()),
        ("category", StringType()),
        ("unit_price", DecimalType(12, 2)),
        ("unit_cost", DecimalType(12, 2)),
        ("margin_pct", DecimalType(6, 4)),
        ("order_item_quantity", LongType()),
        ("order_item_discount_rate", DecimalType(6, 4)),
        ("order_item_product_price", DecimalType(18, 2)),
        ("order_item_total", DecimalType(18, 2)),
        ("order_item_profit_ratio", DecimalType(10, 4)),
        ("benefit_per_order", DecimalType(18, 2)),
        ("sales", DecimalType(18, 2)),
        ("region", StringType()),
        ("market", StringType()),
        ("customer_segment", StringType()),
        ("year", IntegerType()),
        ("month", IntegerType()),
        ("week", IntegerType()),
        ("day_of_week", IntegerType()),
        ("loaded_at", TimestampType()),
    ]
)

# Product master maintained by planners.
PRODUCT_CATALOG_SCHEMA = _struct(
    [
        ("product_id", StringType()),
        ("product_name", StringType()),
        ("category", StringType()),
        ("unit_price", DecimalType(12, 2)),
        ("unit_cost", DecimalType(12, 2)),
        ("margin_pct", DecimalType(6, 4)),
        ("lead_time_days_min", IntegerType()),
        ("lead_time_days_max", IntegerType()),
        ("base_weekly_demand", IntegerType()),
    ]
)

# Holiday calendar: each day ds counts with lower_window days before and upper_window after.
HOLIDAY_SCHEMA = _struct(
    [
        ("holiday", StringType()),
        ("ds", DateType()),
        ("lower_window", IntegerType()),
        ("upper_window", IntegerType()),
    ]
)

# Weekly demand and closing stock per warehouse item, one row per item and week.
ITEM_WEEK_SCHEMA = _struct(
    [
        ("item_id", LongType()),
        ("week_start", DateType()),
        ("product_id", StringType()),
        ("region", StringType()),
        ("category", StringType()),
        ("total_quantity", LongType()),
        ("avg_discount_rate", DoubleType()),
        ("late_delivery_pct", DoubleType()),
        ("closing_stock", LongType()),
    ]
)
