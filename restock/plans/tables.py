"""Lazy frames of the cleaned tables a data folder yields.

Nothing here runs a job: each property is a logical plan that Catalyst optimizes
together with whatever reads it, so column pruning and filters reach the scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from restock.operators import cleaning, demand, inventory
from restock.sources import readers
from restock.sources.storage import ensure_checkpoint_dir, exists


class DemandTables:
    """Order lines of a data folder and the tables cleaned from them."""

    def __init__(self, spark: SparkSession, data_dir: str, lines_table: str = "order_lines"):
        self.spark = spark
        self.data_dir = data_dir
        self.lines_table = lines_table

    def path(self, name: str) -> str:
        return readers.table_path(self.data_dir, name)

    @cached_property
    def raw_lines(self) -> DataFrame:
        return readers.read_raw_order_lines(self.spark, self.path(self.lines_table))

    @cached_property
    def lines(self) -> DataFrame:
        return readers.parse_order_dates(self.raw_lines)

    @cached_property
    def products(self) -> DataFrame:
        return cleaning.dim_products(self.lines)

    @cached_property
    def geography(self) -> DataFrame:
        return cleaning.dim_geography(self.lines)

    @cached_property
    def fact(self) -> DataFrame:
        return cleaning.fact_order_lines(self.lines)

    @cached_property
    def weekly(self) -> DataFrame:
        return demand.weekly_demand(self.fact, self.products)

    @cached_property
    def monthly(self) -> DataFrame:
        return demand.monthly_demand(self.fact, self.products)

    @cached_property
    def catalog(self) -> DataFrame:
        """The product master, or the product dimension where the folder has none."""
        path = self.path("product_catalog")
        if not exists(self.spark, path):
            return inventory.catalog_from_products(self.products)
        return readers.read_product_catalog(self.spark, path)

    @cached_property
    def holidays(self) -> DataFrame:
        return readers.read_holidays(self.spark, self.path("holiday_dates"))

    def with_weekly(self, weekly: DataFrame) -> "DemandTables":
        """Use a saved weekly table instead of rebuilding it from the order lines."""
        self.__dict__["weekly"] = weekly
        return self

    def materialized(self) -> "DemandTables":
        """Checkpoint weekly demand once, for runs that read it from many branches.

        Weekly demand holds one row per series and week, far fewer than the order
        lines, so writing it to the checkpoint folder is cheap and keeps every
        later branch from scanning and cleaning the lines again.
        """
        if "weekly" not in self.__dict__ or not getattr(self, "_checkpointed", False):
            ensure_checkpoint_dir(self.spark)
            self.with_weekly(self.weekly.checkpoint())
            self._checkpointed = True
        return self

    def as_dict(self) -> dict[str, DataFrame]:
        return {"fact": self.fact, "products": self.products, "weekly": self.weekly, "monthly": self.monthly}
