"""Keep the fact and weekly demand current from order lines arriving as a stream.

The stream is read with Structured Streaming (file source, explicit schema), and each
micro-batch is a delivery to a demand store (``restock.plans.demand_store``): the fact takes,
per order_item_id, the first valid delivery, and weekly demand follows in the weeks that
the batch touches, old weeks of late lines included. Lines are never dropped for lateness.

A batch that runs again after a failure replaces what it wrote before, and the streaming
checkpoint makes a restarted query resume after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from restock.operators.cleaning import FACT_INPUT_COLUMNS, PRODUCT_COLUMNS
from restock.plans.demand_store import WEEK, DemandStore
from restock.sources.readers import parse_order_dates
from restock.sources.schemas import ORDER_LINE_SCHEMA

# A batch is read as it was planned, whatever is used of it, so the stream itself leaves out what the store doesn't need.
STORE_INPUT_COLUMNS = tuple(f.name for f in ORDER_LINE_SCHEMA if f.name in (*FACT_INPUT_COLUMNS, *PRODUCT_COLUMNS))


def read_order_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Order-line files of a folder as a stream, oldest file first."""
    return (
        spark.readStream.schema(ORDER_LINE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )


def _run(stream: DataFrame, merge: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Merge every file present, batch by batch, resuming from the checkpoint."""
    (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def ingest_fact_stream(spark: SparkSession, source_dir: str, out_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Run the fact stream over every file present; returns the fact."""
    store = DemandStore(spark, out_dir)
    _run(read_order_stream(spark, source_dir, max_files_per_trigger).select(*FACT_INPUT_COLUMNS),
         lambda batch, number: store.merge_lines(parse_order_dates(batch), number), f"{out_dir}/_checkpoint_fact")
    return store.fact


def merge_weekly_batch(spark: SparkSession, batch: DataFrame, out_dir: str, batch_id: int) -> None:
    """Update the fact, the dimensions and the touched weeks of demand."""
    lines = parse_order_dates(batch).persist()
    DemandStore(spark, out_dir).merge(lines, batch_id, (WEEK,))
    lines.unpersist()


def weekly_demand_stream(spark: SparkSession, source_dir: str, out_dir: str,
                         max_files_per_trigger: int = 1) -> DataFrame:
    """Run the weekly-demand stream over every file present; returns the weekly table."""
    _run(read_order_stream(spark, source_dir, max_files_per_trigger).select(*STORE_INPUT_COLUMNS),
         lambda batch, number: merge_weekly_batch(spark, batch, out_dir, number), f"{out_dir}/_checkpoint_weekly")
    return DemandStore(spark, out_dir).weekly
