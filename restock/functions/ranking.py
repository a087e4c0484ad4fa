"""Exact ranks over a sorted column without sorting everything in one task.

Values are range-partitioned, so each partition holds a contiguous slice of the
global order. Counting rows per partition gives each slice its offset; a row's
rank is its position inside its slice plus that offset. Only the per-partition
counts, one row per partition and group, travel to the small window; the data
itself stays spread over all partitions. The range-partitioned rows are
checkpointed once, so both passes, and any statistic derived afterwards, read
the same materialized rows instead of recomputing their lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restock.sources.storage import ensure_checkpoint_dir


def global_rank(df: DataFrame, group: list[str], order: list[str], rank_col: str = "_rank") -> DataFrame:
    """Zero-based position of each row within its group, ordered by ``order`` ascending.

    Adds ``_group_n``, the number of rows in the row's group.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(*group, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    counts = ranged.groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    offsets = counts.withColumns(
        {"_off": F.coalesce(F.sum("_cnt").over(before), F.lit(0)), "_group_n": F.sum("_cnt").over(whole)}
    ).drop("_cnt")
    within = Window.partitionBy("_part", *group).orderBy(*order)
    ranked = ranged.withColumn("_pos", F.row_number().over(within) - 1)
    return (
        ranked.join(offsets, ["_part", *group])
        .withColumn(rank_col, (F.col("_off") + F.col("_pos")).cast("long"))
        .drop("_part", "_off", "_pos")
    )


def sorted_codes(values: DataFrame, columns: dict[str, str]) -> dict[str, DataFrame]:
    """Codes for several text columns at once: one stacked distinct set, one ranking pass."""
    stacked = values.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("_column"), F.col(c).cast("string").alias("_value"))
                           for c in columns]))
    ).where(F.col("_value").isNotNull()).distinct()
    ranked = global_rank(stacked, ["_column"], ["_value"], "_code")
    return {
        c: ranked.where(F.col("_column") == c).select(F.col("_value").alias(c), F.col("_code").cast("int").alias(code))
        for c, code in columns.items()
    }


def grouped_mean_median(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Per group, over non-NULL ``value``: count ``_n``, mean ``_mean`` and exact median ``_median``.

    The median is the middle value, or the mean of the two middle values. A hash of
    the whole row orders equal values, so many ties still spread over partitions.
    """
    vals = df.where(F.col(value).isNotNull()).select(*group, value, F.xxhash64(*df.columns).alias("_tie"))
    ranked = global_rank(vals, group, [value, "_tie"])
    lo = F.floor((F.col("_group_n") - 1) / 2)
    hi = F.ceil((F.col("_group_n") - 1) / 2)
    middle = F.when((F.col("_rank") == lo) | (F.col("_rank") == hi), F.col(value))
    return ranked.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_n"), F.avg(value).alias("_mean"), F.avg(middle).alias("_median")
    )
