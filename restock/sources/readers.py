"""Readers for the raw inputs: explicit schemas, checked columns, parsed dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from restock.functions.columns import parse_date_text
from restock.sources.schemas import HOLIDAY_SCHEMA, ITEM_WEEK_SCHEMA, ORDER_LINE_SCHEMA, PRODUCT_CATALOG_SCHEMA


class MissingColumnsError(ValueError):
    """An input lacks columns its schema declares."""


def _file_columns(spark: SparkSession, path: str, fmt: str) -> list[str]:
    reader = spark.read
    if fmt == "csv":
        reader = reader.option("header", True)
    # Parquet and CSV headers are read from metadata or the first line only.
    return reader.format(fmt).load(path).columns


def read_with_schema(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                     csv_options: dict | None = None) -> DataFrame:
    """Read ``path`` by column name with a declared schema; a missing column is an error.

    CSV needs a header row; ``csv_options`` passes the file's conventions (null
    marker, timestamp layout) to Spark's CSV reader.
    """
    present = set(_file_columns(spark, path, fmt))
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnsError(f"{path} lacks columns {missing}")
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.options(header=True, enforceSchema=False, **(csv_options or {}))
    return reader.format(fmt).load(path).select(*[f.name for f in schema.fields])


def read_raw_order_lines(spark: SparkSession, path: str, fmt: str = "parquet",
                         csv_options: dict | None = None) -> DataFrame:
    """Order lines exactly as delivered, dates still as text."""
    return read_with_schema(spark, path, ORDER_LINE_SCHEMA, fmt, csv_options)


def parse_order_dates(raw: DataFrame) -> DataFrame:
    """Turn both date texts into dates; every other column keeps its value."""
    return raw.withColumns(
        {"order_date": parse_date_text("order_date"), "shipping_date": parse_date_text("shipping_date")}
    )


def scan_order_lines(spark: SparkSession, path: str, fmt: str = "parquet",
                     csv_options: dict | None = None) -> DataFrame:
    """Read raw order lines with their declared schema and parse both dates."""
    return parse_order_dates(read_raw_order_lines(spark, path, fmt, csv_options))


def read_product_catalog(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_with_schema(spark, path, PRODUCT_CATALOG_SCHEMA, fmt)


def read_holidays(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_with_schema(spark, path, HOLIDAY_SCHEMA, fmt)


def read_item_weeks(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_with_schema(spark, path, ITEM_WEEK_SCHEMA, fmt)


def table_path(data_dir: str, name: str) -> str:
    """Location of a named input table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
