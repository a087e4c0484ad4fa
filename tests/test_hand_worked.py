"""Hand-worked cases for cleaning, calendars, features, metrics, policy and impact."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from restock.functions.columns import iso_year, monday_week_number, normal_upper_tail, parse_date_text, week_start
from restock.operators import baselines, cleaning, evaluation, features, impact, inventory
from restock.sources.readers import parse_order_dates
from tests.rows import line, raw_lines, weekly_series

SERIES = [10, 12, 14, 16, 18, 20, 22, 24]


def fact_of(spark, rows):
    return cleaning.fact_order_lines(parse_order_dates(raw_lines(spark, rows)))


def test_fact_prices(spark):
    rows = [
        line(order_item_id=1),
        line(order_item_id=2, order_item_discount_rate="0.8"),
        line(order_item_id=3, unit_price="9.99", unit_cost="6", order_item_discount_rate="0.15",
             order_item_quantity=10),
    ]
    got = {r.order_item_id: r for r in fact_of(spark, rows).collect()}
    assert (got[1].sale_price, got[1].line_total, got[1].line_profit) == (Decimal("90"), Decimal("270"), Decimal("90"))
    assert got[2].discount_rate == Decimal("0.5")
    assert (got[2].sale_price, got[2].line_total, got[2].line_profit) == (Decimal("50"), Decimal("150"), Decimal("-30"))
    assert (got[3].sale_price, got[3].line_total, got[3].line_profit) == (
        Decimal("8.4915"), Decimal("84.92"), Decimal("24.92"))


def test_fact_validity_rules(spark):
    rows = [
        line(order_item_id=1, late_delivery_risk=None),
        line(order_item_id=2, order_item_discount_rate=None),
        line(order_item_id=3, order_status=None),
        line(order_item_id=4, order_date="n/a"),
        line(order_item_id=5, product_id=None),
        line(order_item_id=6, region=None),
        line(order_item_id=7, order_item_quantity=0),
        line(order_item_id=8, unit_price="0"),
        line(order_item_id=9, unit_cost="0"),
        line(order_item_id=10, order_status="Cancelled", product_id="SKU-CANCEL"),
        line(order_item_id=11, order_status="cancelled"),
        line(order_item_id=12, order_item_discount_rate="-0.05"),
        line(order_item_id=13, order_date="2023-02-30"),
    ]
    fact = fact_of(spark, rows)
    got = {r.order_item_id: r for r in fact.collect()}
    assert sorted(got) == [1, 11, 12]
    assert got[1].late_delivery_risk == 0
    products = cleaning.dim_products(parse_order_dates(raw_lines(spark, rows)))
    assert "SKU-CANCEL" in {r.product_id for r in products.collect()}


def test_first_valid_delivery_wins(spark):
    early = dt.datetime(2023, 3, 6, 1)
    late = dt.datetime(2023, 3, 7, 1)
    rows = [
        line(order_item_id=1, order_status="Cancelled", loaded_at=early),
        line(order_item_id=1, order_status="Complete", order_item_quantity=5, loaded_at=late),
        line(order_item_id=2, order_item_quantity=2, loaded_at=early),
        line(order_item_id=2, order_item_quantity=9, loaded_at=late),
        line(order_item_id=2, order_item_quantity=2, loaded_at=early),
    ]
    got = {r.order_item_id: r.quantity for r in fact_of(spark, rows).collect()}
    assert got == {1: 5, 2: 2}


def test_dimensions_first_row_and_lead_days(spark):
    rows = [
        line(order_item_id=2, product_id="A", product_name="second", category="Electronics",
             loaded_at=dt.datetime(2023, 1, 2)),
        line(order_item_id=1, product_id="A", product_name="first", category="Electronics",
             loaded_at=dt.datetime(2023, 1, 1)),
        line(order_item_id=3, product_id="B", category="Home & Garden", market="M", region="X",
             loaded_at=dt.datetime(2023, 1, 1)),
        line(order_item_id=4, product_id="C", category="electronics", market="M", region="Y",
             loaded_at=dt.datetime(2023, 1, 5)),
    ]
    lines = parse_order_dates(raw_lines(spark, rows))
    dims = {r.product_id: r for r in cleaning.dim_products(lines).collect()}
    assert dims["A"].product_name == "first"
    assert (dims["A"].lead_time_min, dims["A"].lead_time_max) == (7, 21)
    assert (dims["B"].lead_time_min, dims["B"].lead_time_max) == (7, 14)
    assert (dims["C"].lead_time_min, dims["C"].lead_time_max) == (7, 14)
    geo = {r.market: r.region for r in cleaning.dim_geography(lines).collect()}
    assert geo["M"] == "X"


@pytest.mark.parametrize(
    "day,monday,week0,iso",
    [
        (dt.date(2022, 1, 1), dt.date(2021, 12, 27), 0, (2021, 52)),
        (dt.date(2022, 12, 31), dt.date(2022, 12, 26), 52, (2022, 52)),
        (dt.date(2023, 1, 1), dt.date(2022, 12, 26), 0, (2022, 52)),
        (dt.date(2024, 1, 1), dt.date(2024, 1, 1), 1, (2024, 1)),
        (dt.date(2024, 12, 30), dt.date(2024, 12, 30), 53, (2025, 1)),
    ],
)
def test_calendar(spark, day, monday, week0, iso):
    d = F.lit(day)
    r = spark.range(1).select(week_start(d).alias("m"), monday_week_number(d).alias("w"),
                              iso_year(d).alias("y"), F.weekofyear(d).alias("iw")).first()
    assert (r.m, r.w, (r.y, r.iw)) == (monday, week0, iso)


def test_date_text_parsing(spark):
    texts = ["2024-01-05", "2024-01-05 10:00:00", "2024-01-05T10:00:00", "2023-02-30", "n/a", "", None,
             "00/00/0000", "TBD"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.d for r in df.select(parse_date_text("s").alias("d")).collect()]
    assert got[:3] == [dt.date(2024, 1, 5)] * 3
    assert got[3:] == [None] * 6


def test_features_on_a_small_series(spark):
    one = weekly_series(spark, SERIES)
    other = weekly_series(spark, [99, 1, 50, 3, 70, 2, 1, 8], region="R2")
    feats = features.add_features(one.unionByName(other)).where("region = 'R1'").orderBy("week_start").collect()
    assert feats[1].lag_1w == 10 and feats[1].roll_mean_4w is None and feats[1].roll_std_4w == 0
    assert feats[1].trend_slope_8w is None and feats[2].trend_slope_8w is None
    r5 = feats[4]
    assert r5.lag_4w == 10 and r5.roll_mean_4w == 13
    assert r5.roll_std_4w == pytest.approx(2.5820, abs=1e-4)
    assert (r5.roll_min_4w, r5.roll_max_4w) == (10, 16)
    assert r5.trend_slope_8w == pytest.approx(2.0)
    assert r5.demand_momentum == pytest.approx(0.8)
    alone = features.add_features(one).orderBy("week_start").collect()
    assert [r.asDict() for r in alone] == [r.asDict() for r in feats]


def test_year_over_year_by_iso_week(spark):
    values = list(range(1, 60))
    feats = features.add_features(weekly_series(spark, values, start=dt.date(2021, 1, 4))).orderBy("week_start")
    rows = feats.collect()
    assert rows[52].yoy_qty == rows[0].total_quantity
    assert rows[52].yoy_growth == pytest.approx((53 - 1) / 1)
    assert all(r.yoy_qty is None for r in rows[:52])


def test_naive_holdout_metrics(spark):
    weekly = weekly_series(spark, SERIES)
    naive = baselines.naive_holdout(weekly, min_weeks=1)
    rows = naive.orderBy("week_start").collect()
    assert [r.forecast for r in rows] == [20.0, 20.0] and rows[0].train_size == 6
    m = evaluation.forecast_metrics(naive, evaluation.series_categories(weekly)).first()
    assert m.mape == pytest.approx(12.8788, abs=1e-4)
    assert m.rmse == pytest.approx(3.1623, abs=1e-4)
    assert m.residual_std == pytest.approx(1.0)


def test_short_series_fallback_metrics(spark):
    weekly = weekly_series(spark, SERIES)
    flat = baselines.short_series_fallback(weekly, min_weeks=1)
    rows = flat.orderBy("week_start").collect()
    assert rows[0].train_size == 4 and {r.forecast for r in rows} == {16.0}
    m = evaluation.forecast_metrics(flat, evaluation.series_categories(weekly)).first()
    assert m.mape == pytest.approx(22.9293, abs=1e-4)
    assert m.rmse == pytest.approx(5.4772, abs=1e-4)
    assert m.residual_std == pytest.approx(2.2361, abs=1e-4)


def test_zero_actuals_give_no_mape(spark):
    weekly = weekly_series(spark, [0] * 8)
    m = evaluation.forecast_metrics(baselines.naive_holdout(weekly, min_weeks=1),
                                    evaluation.series_categories(weekly)).first()
    assert m.mape is None and m.rmse == 0.0


POLICY_INPUTS = "product_id string, region string, model string, avg_weekly_demand double, residual_std double, " \
                "unit_cost decimal(12,2), lead_time_days_min int, lead_time_days_max int, lead_time_weeks double"


def policy_rows(spark):
    rows = [("P", "R", "Naive", 100.0, 20.0, Decimal("50.00"), 7, 21, 2.0),
            ("P", "R", "Naive one-step", 100.0, 10.0, Decimal("50.00"), 7, 21, 2.0)]
    return inventory.inventory_policy(spark.createDataFrame(rows, POLICY_INPUTS))


def test_inventory_policy_figures(spark):
    got = {r.model: r for r in policy_rows(spark).collect()}
    b, i = got["Naive"], got["Naive one-step"]
    assert (b.safety_stock_units, b.reorder_point_units, b.eoq_units) == (46.5, 246.5, 228.0)
    assert (b.annual_holding_cost, b.annual_order_cost, b.total_annual_inventory_cost) == (465.0, 1140.35, 1605.35)
    assert (i.safety_stock_units, i.reorder_point_units) == (23.3, 223.3)
    assert (i.annual_holding_cost, i.total_annual_inventory_cost) == (233.0, 1373.35)


def test_stockout_and_impact_figures(spark):
    policies = policy_rows(spark)
    p = {r.model: r.stockout_prob for r in inventory.stockout_probability(policies).collect()}
    assert p["Naive"] == pytest.approx(0.050086, abs=1e-6)
    assert p["Naive one-step"] == pytest.approx(0.049722, abs=1e-6)
    catalog = spark.createDataFrame([("P", Decimal("80.00"), Decimal("0.3750"))],
                                    "product_id string, unit_price decimal(12,2), margin_pct decimal(6,4)")
    detail = impact.impact_by_series(policies, catalog).first()
    assert detail.total_cost_baseline == pytest.approx(8278.37, abs=0.02)
    assert detail.total_cost_improved == pytest.approx(7989.57, abs=0.02)
    total = impact.impact_summary(impact.impact_by_series(policies, catalog)).first()
    assert total.total_annual_savings == 289.0 and total.savings_pct == 3.5
    assert (total.overstock_savings, total.stockout_savings) == (232.0, 57.0)


def test_normal_tail(spark):
    z = spark.createDataFrame([(v,) for v in (-2.0, 0.0, 1.0, 1.645, 3.0)], "z double")
    got = [r.p for r in z.select(normal_upper_tail(F.col("z")).alias("p")).collect()]
    want = [0.9772498681, 0.5, 0.1586552539, 0.0499849055, 0.0013498980]
    assert got == pytest.approx(want, abs=1e-7)
