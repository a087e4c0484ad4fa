"""Account for every delivered order line: loaded, repeated, or rejected and why.

A rejected line is recognised from its own columns. Among valid lines the first delivery
of each order_item_id is loaded and the others are repeats; counts and sums per id are
combined before the shuffle, so an id with very many copies stays cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from restock.functions.columns import parse_date_text
from restock.operators.cleaning import CLEANING_CTES, REQUIRED_FOR_FACT


def rejection_reason() -> Column:
    """Why an order line as delivered cannot enter the fact; NULL for a valid line."""
    missing = F.lit(False)
    for name in REQUIRED_FOR_FACT:
        missing = missing | F.col(name).isNull()
    amounts = [F.col(c) for c in ("order_item_quantity", "unit_price", "unit_cost")]
    for amount in amounts:
        missing = missing | amount.isNull()
    return (
        F.when(parse_date_text("order_date").isNull(), "bad date")
        .when(F.col("order_status") == "Cancelled", "cancelled")
        .when(missing, "incomplete")
        .when(F.least(*[a.cast("double") for a in amounts]) <= 0, "not positive")
    )


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Rejected order lines exactly as delivered, with the ``outcome`` that explains each."""
    return raw.withColumn("outcome", rejection_reason()).where("outcome is not null")


def _totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("outcome").agg(
        F.sum("row_count").alias("row_count"), F.sum("units").alias("units"),
        F.sum("sales").cast(DecimalType(38, 2)).alias("sales"))


def order_line_audit(raw: DataFrame, rejected: DataFrame, products: DataFrame) -> DataFrame:
    """(outcome, row_count, units, sales) over all of ``raw``.

    ``rejected`` holds the rows of ``rejected_lines``. A loaded line whose product the
    product dimension lacks counts as 'no product', since weekly demand never sees it.
    """
    valid = raw.where(rejection_reason().isNull()).select(
        "order_item_id", "product_id", "loaded_at", F.col("order_item_quantity").alias("units"), "sales")
    known = valid.join(products.select("product_id", F.lit(True).alias("known")), "product_id", "left")
    # Deliveries of an id with the same time are copies, so every column's first value is from one line.
    first = lambda column: F.min_by(column, "loaded_at")
    ids = known.withColumn("known", F.coalesce("known", F.lit(False))).groupBy("order_item_id").agg(
        F.count("*").alias("n"), F.sum("units").alias("all_units"), F.sum("sales").alias("all_sales"),
        F.count("sales").alias("n_sales"), first("units").alias("units"), first("sales").alias("sales"),
        first("known").alias("known"))
    others_sold = F.col("n_sales") > F.col("sales").isNotNull().cast("int")
    other_sales = F.when(others_sold, F.col("all_sales") - F.coalesce("sales", F.lit(0)))
    kept = F.struct(F.when(F.col("known"), "loaded").otherwise("no product").alias("outcome"),
                    F.lit(1).cast("long").alias("row_count"), F.col("units").alias("units"),
                    F.col("sales").cast(DecimalType(30, 2)).alias("sales"))
    repeats = F.struct(F.lit("repeat").alias("outcome"), (F.col("n") - 1).alias("row_count"),
                       (F.col("all_units") - F.col("units")).alias("units"),
                       other_sales.cast(DecimalType(30, 2)).alias("sales"))
    accepted = ids.select(F.inline(F.array(kept, repeats))).where("row_count > 0")
    refused = rejected.select("outcome", F.lit(1).cast("long").alias("row_count"),
                              F.col("order_item_quantity").alias("units"), "sales")
    return _totals(accepted).unionByName(_totals(refused))


ORDER_LINE_AUDIT_SQL = f"""WITH {CLEANING_CTES},
judged AS (
  SELECT *, CASE
    WHEN order_date IS NULL THEN 'bad date'
    WHEN order_status = 'Cancelled' THEN 'cancelled'
    WHEN order_id IS NULL OR product_id IS NULL OR order_status IS NULL OR shipping_mode IS NULL
      OR order_item_discount_rate IS NULL OR region IS NULL OR market IS NULL
      OR customer_segment IS NULL THEN 'incomplete'
    WHEN order_item_quantity <= 0 OR unit_price <= 0 OR unit_cost <= 0 THEN 'not positive' END AS reason
  FROM parsed
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY order_item_id, reason IS NULL ORDER BY loaded_at) AS delivery FROM judged
)
SELECT coalesce(reason, CASE WHEN delivery > 1 THEN 'repeat'
         WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'no product' ELSE 'loaded' END) AS outcome,
       count(*) AS row_count, CAST(sum(order_item_quantity) AS BIGINT) AS units, sum(sales) AS sales
FROM numbered GROUP BY 1"""
