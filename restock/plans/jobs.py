"""Batch jobs: load and roll up, incremental reload, feature build, impact and planning runs.

Every job writes its stages as Parquet tables under one output folder and reads
later stages from what it wrote, which cuts lineage and lets a restarted run
reuse finished stages: a stage counts as finished only when Spark's commit
marker is present, and an unfinished one is overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from restock.operators import audit, cleaning, demand, features, impact, inventory
from restock.plans.demand_store import DemandStore
from restock.sources import readers, storage

LOAD_STAGES = ("dim_products", "dim_geography", "fact_order_lines", "agg_weekly_demand", "agg_monthly_sku")
WEEKLY_KEYS = ["week_start", "product_id", "region"]
MONTHLY_KEYS = ["year", "month", "product_id", "region"]
SORT_KEYS = {"agg_weekly_demand": WEEKLY_KEYS, "agg_monthly_sku": MONTHLY_KEYS}


class StopRequested(RuntimeError):
    """Raised after the stage a caller asked the job to stop at."""


def _stage(spark: SparkSession, out_dir: str, name: str, build, stop_after: str | None) -> DataFrame:
    path = f"{out_dir}/{name}"
    if not storage.is_complete(spark, path):
        storage.write_parquet(build(), path, SORT_KEYS.get(name))
    if stop_after == name:
        raise StopRequested(name)
    return spark.read.parquet(path)


def _row_counts(raw: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    return demand.table_row_counts({"raw_orders": raw, **tables})


def demand_tables_job(spark: SparkSession, lines_path: str, out_dir: str, stop_after: str | None = None) -> DataFrame:
    """Read raw order lines, build dimensions, fact, weekly and monthly demand; write all.

    Returns (table_name, row_count) for the raw input and the five written tables.
    Finished stages found in ``out_dir`` are reused as written.
    """
    raw = readers.read_raw_order_lines(spark, lines_path)
    lines = readers.parse_order_dates(raw)
    t: dict[str, DataFrame] = {}
    t["dim_products"] = _stage(spark, out_dir, "dim_products", lambda: cleaning.dim_products(lines), stop_after)
    t["dim_geography"] = _stage(spark, out_dir, "dim_geography", lambda: cleaning.dim_geography(lines), stop_after)
    t["fact_order_lines"] = _stage(spark, out_dir, "fact_order_lines", lambda: cleaning.fact_order_lines(lines),
                                   stop_after)
    t["agg_weekly_demand"] = _stage(
        spark, out_dir, "agg_weekly_demand",
        lambda: demand.weekly_demand(t["fact_order_lines"], t["dim_products"]), stop_after,
    )
    t["agg_monthly_sku"] = _stage(
        spark, out_dir, "agg_monthly_sku",
        lambda: demand.monthly_demand(t["fact_order_lines"], t["dim_products"]), stop_after,
    )
    return _row_counts(raw, t)


def load_insert_if_absent(stored: DataFrame, new: DataFrame, key: str | list[str]) -> DataFrame:
    """Stored rows unchanged, plus the new rows whose key is not stored yet."""
    keys = [key] if isinstance(key, str) else list(key)
    return stored.unionByName(new.join(stored.select(*keys), keys, "left_anti").select(*stored.columns))


def load_upsert(stored: DataFrame, recomputed: DataFrame, keys: list[str]) -> DataFrame:
    """Recomputed rows replace stored rows with the same key; other stored rows stay."""
    kept = stored.join(recomputed.select(*keys), keys, "left_anti").select(*stored.columns)
    return kept.unionByName(recomputed)


def incremental_reload_job(spark: SparkSession, store_dir: str, lines_path: str, delivery: int | None = None) -> DataFrame:
    """Merge a delivery of order lines into the demand store under ``store_dir``, in place.

    Stored dimension and fact rows win; only new keys are added. Files of weeks and months
    that the delivery doesn't touch stay as they are. Merging the same lines again changes
    nothing. A job that is started again after a failure names the ``delivery`` it was
    merging; without it, the lines get the next number.

    Returns (table_name, row_count) for the delivered lines and the five merged tables.
    """
    raw = readers.read_raw_order_lines(spark, lines_path)
    store = DemandStore(spark, store_dir)
    store.merge(readers.parse_order_dates(raw), store.next_delivery() if delivery is None else delivery)
    return _row_counts(raw, dict(zip(LOAD_STAGES, (store.products, store.geography, store.fact, store.weekly, store.monthly))))


def incremental_features_job(spark: SparkSession, store_dir: str, lines_path: str, delivery: int | None = None) -> DataFrame:
    """Merge a delivery into the demand store and bring its feature matrix up to date; returns the matrix.

    Every delivery of the store must come this way, since only the rows that one changes are worked
    out again. After a failure, name the ``delivery`` as for ``incremental_reload_job``.
    """
    store = DemandStore(spark, store_dir)
    number = store.next_delivery() if delivery is None else delivery
    store.merge(readers.scan_order_lines(spark, lines_path), number)
    store.refresh_features(number)
    return store.features


class MissingColumnsError(ValueError):
    """A saved table lacks the key or target columns a job needs."""


def feature_build_job(spark: SparkSession, weekly_path: str, out_path: str, target: str = "total_quantity") -> DataFrame:
    """Read saved weekly demand with its own schema, add the model features, write the matrix.

    A matrix already committed at ``out_path`` is reused as written.
    """
    weekly = spark.read.parquet(weekly_path)
    needed = ["week_start", "product_id", "region", target]
    missing = [c for c in needed if c not in weekly.columns]
    if missing:
        raise MissingColumnsError(f"{weekly_path} lacks {missing}")
    if not storage.is_complete(spark, out_path):
        storage.write_parquet(features.feature_matrix(weekly, target), out_path)
    return spark.read.parquet(out_path)


def naive_impact_job(spark: SparkSession, lines_path: str, catalog_path: str, out_dir: str) -> DataFrame:
    """End to end on the exact stand-in forecasts: metrics, summary, both policies, impact.

    Writes weekly demand, per-series metrics, the model summary, both policies and
    the impact detail; returns the impact summary computed from the written detail.
    """
    from restock.operators import baselines, evaluation

    lines = readers.scan_order_lines(spark, lines_path)
    catalog = readers.read_product_catalog(spark, catalog_path)
    products = cleaning.dim_products(lines)
    weekly = _stage(spark, out_dir, "weekly_demand",
                    lambda: demand.weekly_demand(cleaning.fact_order_lines(lines), products), None)
    forecasts = baselines.standin_forecasts(weekly)
    metrics = _stage(spark, out_dir, "forecast_metrics", lambda: evaluation.forecast_metrics(
        forecasts, evaluation.series_categories(weekly)), None)
    _stage(spark, out_dir, "model_summary", lambda: evaluation.model_summary(metrics), None)
    policies = _stage(spark, out_dir, "inventory_policy", lambda: inventory.inventory_policy(
        inventory.policy_inputs(metrics, demand.series_demand_stats(weekly), catalog)), None)
    detail = _stage(spark, out_dir, "impact_by_series", lambda: impact.impact_by_series(policies, catalog), None)
    return impact.impact_summary(detail)


def order_line_audit_job(spark: SparkSession, lines_path: str, out_dir: str) -> DataFrame:
    """Write the rejected lines with their outcomes; return the totals of every outcome."""
    raw = readers.read_raw_order_lines(spark, lines_path)
    path = f"{out_dir}/rejected_lines"
    if not storage.is_complete(spark, path):
        storage.write_parquet(audit.rejected_lines(raw), path)
    products = cleaning.dim_products(readers.parse_order_dates(raw))
    return audit.order_line_audit(raw, spark.read.parquet(path), products)


def _merge_ctes() -> str:
    from restock.operators.cleaning import cleaning_ctes
    from restock.operators.demand import DEMAND_CTES, demand_ctes

    return DEMAND_CTES + "," + cleaning_ctes("order_line_batch", "b_") + """,
m_fact AS (SELECT * FROM fact UNION ALL
           SELECT * FROM b_fact WHERE order_item_id NOT IN (SELECT order_item_id FROM fact)),
m_products AS (SELECT * FROM products UNION ALL
               SELECT * FROM b_products WHERE product_id NOT IN (SELECT product_id FROM products)),
m_geography AS (SELECT * FROM geography UNION ALL
                SELECT * FROM b_geography WHERE market NOT IN (SELECT market FROM geography)),""" + demand_ctes("m_") + """,
u_weekly AS (
  SELECT * FROM weekly w WHERE NOT EXISTS (
    SELECT 1 FROM m_weekly r WHERE r.week_start = w.week_start AND r.product_id = w.product_id AND r.region = w.region)
  UNION ALL SELECT * FROM m_weekly
),
u_monthly AS (
  SELECT * FROM monthly w WHERE NOT EXISTS (
    SELECT 1 FROM m_monthly r WHERE r.year = w.year AND r.month = w.month AND r.product_id = w.product_id
                                AND r.region = w.region)
  UNION ALL SELECT * FROM m_monthly
)"""


MERGE_CTES = _merge_ctes()


def _counts_sql(raw: str, names: tuple[str, ...]) -> str:
    parts = [f"SELECT 'raw_orders' AS table_name, count(*) AS row_count FROM {raw}"]
    parts += [f"SELECT '{label}', count(*) FROM {cte}" for label, cte in zip(LOAD_STAGES, names)]
    return " UNION ALL ".join(parts)


LOAD_INSERT_IF_ABSENT_SQL = f"WITH {MERGE_CTES} SELECT * FROM m_fact"
LOAD_UPSERT_SQL = f"WITH {MERGE_CTES} SELECT * FROM u_weekly"
DEMAND_TABLES_JOB_SQL = f"WITH {MERGE_CTES} " + _counts_sql(
    "order_lines", ("products", "geography", "fact", "weekly", "monthly"))
INCREMENTAL_RELOAD_JOB_SQL = f"WITH {MERGE_CTES} " + _counts_sql(
    "order_line_batch", ("m_products", "m_geography", "m_fact", "u_weekly", "u_monthly"))
INCREMENTAL_FEATURES_JOB_SQL = (f"WITH {MERGE_CTES}," + features.features_cte("u_weekly")
                                + f" SELECT {', '.join(features.FEATURE_MATRIX_COLUMNS)} FROM features")
