"""Order lines and demand on disk, kept current delivery by delivery.

A delivery costs what it brings, not what is stored:

* ``fact`` is laid out by a hash of the line id. A delivery compares its ids with those of its own
  buckets only, and there with the files whose range of ids it meets.
* ``week_sums`` and ``month_sums`` hold, for each delivery, the sums of its new lines per product
  and region. Sums of all deliveries add up to demand, so stored lines aren't read again.
  ``week_orders`` and ``month_orders`` hold the orders already counted in a group, since lines of
  one order may arrive apart.
* ``weekly`` and ``monthly`` are the demand tables. Only the weeks and months that a delivery
  touches are replaced, and those that show a product which only now has a name. Each row names the
  last delivery that changed it.
* ``features`` holds the model features of weekly demand, if the caller keeps them. A delivery writes
  anew only the rows that look back on what it changed; of several versions of a row, the last counts.

Each delivery writes its own partitions and ignores them when it looks for what is stored. One that
is merged again, after a failure or by mistake, replaces them with the same rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restock.functions.columns import month_start, week_start
from restock.operators import cleaning, demand, features
from restock.sources.readers import parse_order_dates
from restock.sources.schemas import ORDER_LINE_SCHEMA
from restock.sources.storage import exists

#: Parts of the fact by line id.
BUCKETS = 64


class Period(NamedTuple):
    """A demand table and how it is made from the sums of a period."""

    table: str
    name: str
    column: str
    start: Callable[[Column], Column]
    finish: Callable[..., DataFrame]


WEEK = Period("weekly", "week", "week_start", week_start, demand.weekly_from_sums)
MONTH = Period("monthly", "month", "month_start", month_start, demand.monthly_from_sums)


def id_bucket(line_id: Column) -> Column:
    return F.pmod(F.xxhash64(line_id), F.lit(BUCKETS)).cast("int")


class DemandStore:
    """Fact, dimensions and demand under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    @cached_property
    def _schemas(self) -> dict:
        """Schemas of the stored tables, as the operators return them for no lines."""
        lines = parse_order_dates(self.spark.createDataFrame([], ORDER_LINE_SCHEMA))
        fact, delivery = cleaning.fact_order_lines(lines), F.lit(0).cast("long").alias("delivery")
        tables = {"fact": fact.select("*", id_bucket(F.col("order_item_id")).alias("id_bucket"), delivery),
                  "products": cleaning.dim_products(lines).select("*", delivery),
                  "geography": cleaning.dim_geography(lines).select("*", delivery)}
        for period in (WEEK, MONTH):
            keyed = fact.withColumn(period.column, period.start(F.col("order_date")))
            keys = [period.column, "product_id", "region"]
            sums = keyed.groupBy(*keys).agg(*demand.line_sums(), F.count("*").alias("orders"))
            tables[f"{period.name}_sums"] = sums.select("*", delivery)
            tables[f"{period.name}_orders"] = keyed.select(*keys, "order_id", delivery)
            demanded = period.finish(sums, tables["products"].select(*demand.NAME_COLUMNS), delivery)
            tables[period.table] = demanded.withColumn(period.column, F.lit(None).cast("date"))
        tables["features"] = features.feature_matrix(tables["weekly"]).select("*", delivery)
        return {name: table.schema for name, table in tables.items()}

    def read(self, name: str) -> DataFrame:
        """A stored table with its partition columns; empty if no delivery has written it."""
        path, schema = f"{self.root}/{name}", self._schemas[name]
        stored = self.spark.read.schema(schema).parquet(path) if exists(self.spark, path) else self.spark.createDataFrame([], schema)
        return stored.select(*schema.names)

    def _replace(self, name: str, rows: DataFrame, *partitions: str) -> None:
        """Write the partitions that ``rows`` have, and leave all others as they are."""
        (rows.hint("rebalance", *partitions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partitions).parquet(f"{self.root}/{name}"))

    @property
    def fact(self) -> DataFrame:
        return self.read("fact").select(*cleaning.FACT_COLUMNS)

    @property
    def products(self) -> DataFrame:
        return self.read("products").drop("delivery")

    @property
    def geography(self) -> DataFrame:
        return self.read("geography").drop("delivery")

    @property
    def weekly(self) -> DataFrame:
        return self.read("weekly").drop("delivery")

    @property
    def monthly(self) -> DataFrame:
        return self.read("monthly").drop("month_start", "delivery")

    @property
    def features(self) -> DataFrame:
        """The feature matrix of weekly demand, as far as ``refresh_features`` has followed the deliveries."""
        # A row has few versions. Ranking them would sort the whole matrix once more, before its shuffle.
        newest = F.max("delivery").over(Window.partitionBy("week_start", *demand.SERIES_KEYS))
        return self.read("features").withColumn("newest", newest).where("delivery = newest").drop("newest", "delivery")

    def next_delivery(self) -> int:
        """A number above those of all deliveries that have brought lines or products."""
        last = [self.read(name).agg(F.max("delivery")).first()[0] for name in ("fact", "products")]
        return max((n for n in last if n is not None), default=-1) + 1

    def stored_ids(self, lines: DataFrame, delivery: int) -> DataFrame:
        """Ids of other deliveries' lines, from the part of the fact that these lines can meet."""
        line_id = F.col("order_item_id")
        met = lines.agg(F.collect_set(id_bucket(line_id)).alias("buckets"), F.min(line_id).alias("low"), F.max(line_id).alias("high")).first()
        within = F.col("id_bucket").isin(met.buckets) & line_id.between(F.lit(met.low), F.lit(met.high))
        return self.read("fact").where(within & (F.col("delivery") != delivery)).select(line_id)

    def merge_lines(self, lines: DataFrame, delivery: int) -> None:
        """Add the first valid delivery of each line id that isn't stored yet."""
        new = cleaning.fact_order_lines(lines).join(self.stored_ids(lines, delivery), "order_item_id", "left_anti")
        self._replace("fact", new.withColumns({"id_bucket": id_bucket(F.col("order_item_id")), "delivery": F.lit(delivery)}),
                      "id_bucket", "delivery")

    def _merge_keys(self, name: str, rows: DataFrame, key: str, delivery: int) -> None:
        stored = self.read(name).where(F.col("delivery") != delivery).select(key)
        self._replace(name, rows.join(stored, key, "left_anti").withColumn("delivery", F.lit(delivery)), "delivery")

    def _merge_period(self, period: Period, delivery: int) -> None:
        """Add the delivery's new lines to the sums, and replace the periods of demand that change."""
        mine, keys = F.col("delivery") == delivery, [period.column, "product_id", "region"]
        sums, orders = f"{period.name}_sums", f"{period.name}_orders"
        lines = self.read("fact").where(mine).withColumn(period.column, period.start(F.col("order_date")))
        # One value for each week or month of the calendar.
        touched = {r[0] for r in lines.select(period.column).distinct().collect()}
        counted = self.read(orders).where(F.col(period.column).isin(touched) & ~mine).drop("delivery")
        first = lines.select(*keys, "order_id").distinct().join(counted, [*keys, "order_id"], "left_anti")
        self._replace(orders, first.withColumn("delivery", F.lit(delivery)), period.column, "delivery")
        # Read back, since they would be worked out again otherwise. They are counted along with the lines, which saves a join.
        added = self.read(orders).where(mine).select(*keys, F.lit(1).alias("new_order"))
        both = lines.withColumn("new_order", F.lit(0)).unionByName(added, allowMissingColumns=True)
        brought = both.groupBy(*keys).agg(*demand.line_sums(), F.sum("new_order").alias("orders"))
        self._replace(sums, brought.withColumn("delivery", F.lit(delivery)), period.column, "delivery")
        stored, products = self.read(sums), self.read("products")
        others = stored.where(~F.col(period.column).isin(touched))
        named = others.join(products.where(mine), "product_id", "left_semi").select(period.column).distinct()
        changed = touched | {r[0] for r in named.collect()}
        if changed:
            current = demand.merged_sums(stored.where(F.col(period.column).isin(changed)), keys)
            names = products.select(*demand.NAME_COLUMNS, F.col("delivery").alias("named"))
            table = period.finish(current, names, F.greatest("delivery", "named").alias("delivery"))
            if period.column not in table.columns:
                table = table.withColumn(period.column, F.make_date("year", "month", F.lit(1)))
            self._replace(period.table, table, period.column)

    def merge(self, lines: DataFrame, delivery: int, periods: tuple[Period, ...] = (WEEK, MONTH)) -> None:
        """Merge parsed order lines: stored lines and dimension rows win, demand follows."""
        self.merge_lines(lines, delivery)
        self._merge_keys("products", cleaning.dim_products(lines), "product_id", delivery)
        self._merge_keys("geography", cleaning.dim_geography(lines), "market", delivery)
        for period in periods:
            self._merge_period(period, delivery)

    def refresh_features(self, delivery: int) -> None:
        """Work out the features that a merged delivery changes: those of its weeks, and of later rows that look back on them."""
        # Rows that a later delivery has changed again are this one's, too.
        weekly = self.read("weekly").withColumn("changed", F.col("delivery") >= delivery)
        # A series has a row for each week at most, so those that changed are read whole.
        # Their list is short enough to be hashed, so only the windows sort.
        touched = weekly.where("changed").select(*demand.SERIES_KEYS).distinct().hint("shuffle_hash")
        series = weekly.join(touched, list(demand.SERIES_KEYS), "left_semi")
        rows = features.add_features(series, changed="changed").where("stale")
        self._replace("features", rows.select(*features.FEATURE_MATRIX_COLUMNS, F.lit(delivery).alias("delivery")), "week_start", "delivery")
