"""Small order-line and weekly frames built inside tests (all values made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from restock.sources.schemas import ORDER_LINE_SCHEMA

_DEFAULT = {
    "order_id": 1,
    "order_item_id": 1,
    "order_date": "2023-03-06",
    "shipping_date": "2023-03-09",
    "order_status": "Complete",
    "shipping_mode": "Ground",
    "days_for_shipping_real": 3,
    "days_for_shipment_scheduled": 4,
    "late_delivery_risk": 0,
    "product_id": "SKU-000001",
    "product_name": "Test Lamp",
    "category": "Furniture",
    "unit_price": Decimal("100.00"),
    "unit_cost": Decimal("60.00"),
    "margin_pct": Decimal("0.4000"),
    "order_item_quantity": 3,
    "order_item_discount_rate": Decimal("0.1000"),
    "order_item_product_price": Decimal("90.00"),
    "order_item_total": Decimal("270.00"),
    "order_item_profit_ratio": Decimal("0.3333"),
    "benefit_per_order": Decimal("90.00"),
    "sales": Decimal("270.00"),
    "region": "North",
    "market": "North Coast",
    "customer_segment": "Consumer",
    "year": 2023,
    "month": 3,
    "week": 10,
    "day_of_week": 0,
    "loaded_at": dt.datetime(2023, 3, 6, 12, 0, 0),
}


def line(**changes) -> tuple:
    row = {**_DEFAULT, **changes}
    for money in ("unit_price", "unit_cost", "margin_pct", "order_item_discount_rate"):
        if isinstance(row[money], (int, float, str)):
            row[money] = Decimal(str(row[money]))
    return tuple(row[f.name] for f in ORDER_LINE_SCHEMA.fields)


def raw_lines(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, ORDER_LINE_SCHEMA)


WEEKLY_SCHEMA = (
    "week_start date, year int, week_num int, product_id string, product_name string, category string, "
    "region string, total_quantity bigint, total_revenue decimal(38,2), total_profit decimal(38,2), "
    "avg_discount_rate double, order_count bigint, late_delivery_pct double"
)


def weekly_series(spark, values, product="P1", region="R1", start=dt.date(2022, 1, 3), category="Furniture",
                  discount=0.0, late=0.0):
    rows = []
    for i, v in enumerate(values):
        d = start + dt.timedelta(weeks=i)
        rows.append((d, d.year, 0, product, "name", category, region, int(v), Decimal("0.00"), Decimal("0.00"),
                     discount, 1, late))
    return spark.createDataFrame(rows, WEEKLY_SCHEMA)
