"""Order-line accounting, stock review, service levels and the walk-forward backtest."""

import datetime as dt
import math
import tempfile
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from restock.operators import audit, smoothing, stock, walk_forward
from restock.plans import from_dir, jobs
from restock.sources.readers import table_path
from restock.sources.schemas import ITEM_WEEK_SCHEMA, PRODUCT_CATALOG_SCHEMA
from tests.compare import assert_same_rows
from tests.rows import line, raw_lines


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_dir"), request.getfixturevalue(f"duck_{request.param}")


def test_audit_matches_sql_and_keeps_rejected_lines(spark, folder):
    data_dir, duck = folder
    out = tempfile.mkdtemp(prefix="audit-")
    found = jobs.order_line_audit_job(spark, table_path(data_dir, "order_lines"), out)
    assert_same_rows(found, duck.sql(audit.ORDER_LINE_AUDIT_SQL))
    raw = spark.read.parquet(table_path(data_dir, "order_lines"))
    assert found.agg(F.sum("row_count")).first()[0] == raw.count()
    rejected = spark.read.parquet(f"{out}/rejected_lines").drop("outcome")
    assert rejected.count() > 0 and rejected.select(raw.columns).exceptAll(raw).isEmpty()


def test_audit_takes_the_first_outcome_that_applies(spark):
    copy = dict(order_item_id=1, loaded_at=dt.datetime(2023, 3, 7), sales=None, order_item_quantity=5)
    raw = raw_lines(spark, [
        line(order_item_id=1), line(**copy), line(**copy),
        line(order_item_id=2, order_date="n/a", order_status="Cancelled"),
        line(order_item_id=3, order_status="Cancelled", region=None),
        line(order_item_id=4, region=None, order_item_quantity=0), line(order_item_id=5, order_item_quantity=0),
        line(order_item_id=6, product_id="SKU-UNKNOWN"),
    ])
    products = spark.createDataFrame([("SKU-000001",)], "product_id string")
    got = {r.outcome: tuple(r)[1:] for r in audit.order_line_audit(raw, audit.rejected_lines(raw), products).collect()}
    sold = Decimal("270.00")
    assert got == {"loaded": (1, 3, sold), "repeat": (2, 10, None), "bad date": (1, 3, sold), "cancelled": (1, 3, sold),
                   "incomplete": (1, 0, sold), "not positive": (1, 0, sold), "no product": (1, 3, sold)}


def test_stock_review_and_service_levels_match_sql(spark, folder):
    data_dir, duck = folder
    review = from_dir.stock_review_job(spark, data_dir)
    assert_same_rows(review.drop("stockout_prob", "stockout_cost"), duck.sql(stock.STOCK_REVIEW_SQL), digits=5)
    assert_same_rows(from_dir.service_level_cost_job(spark, data_dir), duck.sql(stock.SERVICE_LEVEL_COSTS_SQL), digits=3)


def test_stock_review_by_hand(spark):
    def week(item, number, units, closing):
        return (item, dt.date(2024, 1, 1) + dt.timedelta(weeks=number), f"P{item}", "R", "C", units, 0.0, 0.0, closing)

    weeks = spark.createDataFrame([week(1, 0, 10, 99), week(1, 1, 10, 20), week(1, 2, 10, None), week(2, 0, 0, 5),
                                   week(3, 0, 8, 1)], ITEM_WEEK_SCHEMA)
    master = [(f"P{i}", "n", "C", Decimal(10), Decimal(4), Decimal("0.6"), 7, 21, 1) for i in (1, 2)]
    got = {r.item_id: r for r in stock.stock_review(weeks, spark.createDataFrame(master, PRODUCT_CATALOG_SCHEMA)).collect()}
    # Two weeks of lead time need 20 units, which is just what is left: an even chance to run out.
    assert got[1].on_hand == 20 and got[1].stockout_prob == pytest.approx(0.5, abs=1e-7)
    assert got[1].reorder_point == pytest.approx(20 + 1.645 * 0.1 * math.sqrt(2))
    assert got[1].order_quantity == pytest.approx(math.sqrt(2 * 520 * 50 / 0.8))
    assert got[1].stockout_cost == pytest.approx(0.5 * 52 * 10 * 10 * 0.6, rel=1e-6)
    assert (got[2].order_quantity, got[2].stockout_prob, got[2].overstock_cost) == (0, 0, pytest.approx(4))
    assert got[3].on_hand == 1 and got[3].reorder_point is None and got[3].stockout_cost is None


def test_later_rows_do_not_change_earlier_forecasts():
    rng = np.random.default_rng(3)
    y = 100 + 30 * np.sin(np.arange(160) * 2 * np.pi / 52) + rng.normal(0, 5, 160)
    together = smoothing.holt_winters_paths(y, 52, [112, 124, 148], 12)
    for origin, path in zip([112, 124, 148], together):
        assert np.allclose(path, smoothing.holt_winters_path(y[:origin], 52, 12))


def test_walk_forward_scores_both_models_on_the_same_weeks(spark):
    def series(item, n):
        return [(item, dt.date(2020, 1, 6) + dt.timedelta(weeks=i), "P", "R", "C",
                 round(200 + i + 50 * math.sin(i * 2 * math.pi / 52)), 0.0, 0.0, None) for i in range(n)]

    weeks = spark.createDataFrame(series(1, 152) + series(2, 151), ITEM_WEEK_SCHEMA)
    forecasts = walk_forward.walk_forward_forecasts(weeks)
    rows = {(r.model, r.step): r for r in walk_forward.errors_by_step(forecasts).collect()}
    assert len(rows) == 24 and {r.forecasts for r in rows.values()} == {4}
    y = [r.total_quantity for r in weeks.where("item_id = 1").orderBy("week_start").collect()]
    errors = [(y[t + 4] - y[t - 1]) for t in (104, 116, 128, 140)]
    assert rows["Naive", 5].rmse == pytest.approx(math.sqrt(sum(e * e for e in errors) / 4))
    assert rows["Naive", 5].mape == pytest.approx(25 * sum(abs(e) / y[t + 4] for e, t in zip(errors, (104, 116, 128, 140))))
    assert rows["Holt-Winters", 12].rmse < 0.2 * rows["Naive", 12].rmse
