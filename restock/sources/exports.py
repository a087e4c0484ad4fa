"""Reading saved stage tables back, and exporting named tables as Parquet or CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from restock.sources.readers import read_with_schema

# CSV conventions of exported tables, chosen so a table reads back unchanged: text
# keeps its leading and trailing blanks, timestamps keep microseconds, and NULL is
# written as \N so it stays distinct from empty text.
CSV_NULL = "\\N"
CSV_TIMESTAMP = "yyyy-MM-dd HH:mm:ss.SSSSSS"
CSV_WRITE_OPTIONS = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": CSV_TIMESTAMP,
    "nullValue": CSV_NULL,
}
CSV_READ_OPTIONS = {"timestampFormat": CSV_TIMESTAMP, "nullValue": CSV_NULL}


def scan_stage_table(spark: SparkSession, path: str, schema: StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """A saved stage (weekly demand, catalog, ...) read back so a later stage can start from it.

    Parquet keeps its own schema; CSV needs the stage's schema, checked by column name.
    """
    if schema is None:
        if fmt != "parquet":
            raise ValueError("a CSV stage table needs its schema")
        return spark.read.parquet(path)
    return read_with_schema(spark, path, schema, fmt, CSV_READ_OPTIONS if fmt == "csv" else None)


def export_tables(tables: dict[str, DataFrame], out_dir: str, fmt: str = "parquet",
                  sort_keys: dict[str, list[str]] | None = None) -> dict[str, str]:
    """Write each named table to ``out_dir/<name>``; tables with sort keys come out globally sorted.

    CSV is written with a header row and the conventions above. Returns name -> path.
    """
    sort_keys = sort_keys or {}
    paths = {}
    for name, df in tables.items():
        if name in sort_keys:
            df = df.orderBy(*sort_keys[name])
        writer = df.write.mode("overwrite")
        path = f"{out_dir.rstrip('/')}/{name}"
        if fmt == "csv":
            writer.options(**CSV_WRITE_OPTIONS).csv(path)
        else:
            writer.format(fmt).save(path)
        paths[name] = path
    return paths
