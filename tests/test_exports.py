"""Exported tables read back equal to what was written, in Parquet and CSV."""

import tempfile

from restock.plans.tables import DemandTables
from restock.sources.exports import CSV_READ_OPTIONS, export_tables, scan_stage_table
from restock.sources.schemas import PRODUCT_CATALOG_SCHEMA


def test_round_trip_parquet_and_csv(spark, odd_dir):
    t = DemandTables(spark, odd_dir)
    out = tempfile.mkdtemp(prefix="export-")
    paths = export_tables({"weekly": t.weekly, "catalog": t.catalog}, out,
                          sort_keys={"weekly": ["week_start", "product_id", "region"]})
    back = scan_stage_table(spark, paths["weekly"])
    assert back.exceptAll(t.weekly).count() == 0 and t.weekly.exceptAll(back).count() == 0
    keys = [(r.week_start, r.product_id, r.region) for r in back.collect()]
    assert keys == sorted(keys)
    csv = export_tables({"catalog": t.catalog}, out + "/csv", fmt="csv")
    catalog = scan_stage_table(spark, csv["catalog"], PRODUCT_CATALOG_SCHEMA, fmt="csv")
    assert catalog.exceptAll(t.catalog).count() == 0 and t.catalog.exceptAll(catalog).count() == 0


def test_order_lines_read_from_csv_equal_parquet(spark, odd_dir):
    from restock.sources import readers

    raw = DemandTables(spark, odd_dir).raw_lines
    out = tempfile.mkdtemp(prefix="csv-lines-")
    path = export_tables({"order_lines": raw}, out, fmt="csv")["order_lines"]
    from_csv = readers.scan_order_lines(spark, path, fmt="csv", csv_options=CSV_READ_OPTIONS)
    from_parquet = readers.scan_order_lines(spark, readers.table_path(odd_dir, "order_lines"))
    assert from_csv.schema == from_parquet.schema
    assert from_csv.exceptAll(from_parquet).count() == 0 and from_parquet.exceptAll(from_csv).count() == 0
