"""Cleaning, rollups and business queries against their DuckDB oracle SQL."""

import pytest

from restock.operators import analysis, cleaning, demand
from restock.plans import from_dir
from tests.compare import assert_same_rows

CASES = [
    ("scan_order_lines", cleaning.SCAN_ORDER_LINES_SQL),
    ("order_calendar", cleaning.ORDER_CALENDAR_SQL),
    ("valid_order_lines", cleaning.VALID_ORDER_LINES_SQL),
    ("dedupe_order_lines", cleaning.DEDUPE_ORDER_LINES_SQL),
    ("fact_order_lines", cleaning.FACT_ORDER_LINES_SQL),
    ("dim_products", cleaning.DIM_PRODUCTS_SQL),
    ("dim_geography", cleaning.DIM_GEOGRAPHY_SQL),
    ("dataset_profile", demand.DATASET_PROFILE_SQL),
    ("weekly_demand", demand.WEEKLY_DEMAND_SQL),
    ("monthly_demand", demand.MONTHLY_DEMAND_SQL),
    ("series_demand_stats", demand.SERIES_DEMAND_STATS_SQL),
    ("eligible_series", demand.ELIGIBLE_SERIES_SQL),
    ("top_products_by_revenue", analysis.TOP_PRODUCTS_BY_REVENUE_SQL),
    ("revenue_by_region_category", analysis.REVENUE_BY_REGION_CATEGORY_SQL),
    ("demand_volatility", analysis.DEMAND_VOLATILITY_SQL),
    ("late_delivery_rates", analysis.LATE_DELIVERY_RATES_SQL),
    ("segment_margins", analysis.SEGMENT_MARGINS_SQL),
    ("revenue_mom", analysis.REVENUE_MOM_SQL),
    ("rolling_category_demand", analysis.ROLLING_CATEGORY_DEMAND_SQL),
    ("discount_bucket_margins", analysis.DISCOUNT_BUCKET_MARGINS_SQL),
    ("top_products_by_volume", analysis.TOP_PRODUCTS_BY_VOLUME_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_oracle_sql_on_odd_rows(spark, odd_dir, duck_odd, name, sql):
    result = getattr(from_dir, name)(spark, odd_dir)
    assert_same_rows(result, duck_odd.sql(sql))


@pytest.mark.parametrize("name,sql", CASES[4:13], ids=[c[0] for c in CASES[4:13]])
def test_matches_oracle_sql_at_small_scale(spark, sf001_dir, duck_sf001, name, sql):
    result = getattr(from_dir, name)(spark, sf001_dir)
    assert_same_rows(result, duck_sf001.sql(sql))
