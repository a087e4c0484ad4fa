"""Holdout splits: per series by row position, or one global cutoff week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from restock.operators.demand import SERIES_KEYS

# Rows kept back for testing when the minimum training size leaves none.
FALLBACK_TEST_ROWS = 4


def train_size_expr(n: F.Column, train_frac: float, min_train: int) -> F.Column:
    """max(floor(frac * n), min_train), or n - 4 when that leaves no test row."""
    size = F.greatest(F.floor(n * F.lit(train_frac)), F.lit(min_train))
    return F.when(size >= n, n - FALLBACK_TEST_ROWS).otherwise(size).cast(IntegerType())


def with_positions(weekly: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Adds row_no (from 1, by week_start) and n (rows in the series)."""
    w = Window.partitionBy(*keys).orderBy("week_start")
    return weekly.withColumns(
        {
            "row_no": F.row_number().over(w).cast(IntegerType()),
            "_n": F.count(F.lit(1)).over(Window.partitionBy(*keys)),
        }
    )


def series_holdout_split(weekly: DataFrame, train_frac: float = 0.75, min_train: int = 4,
                         target: str = "total_quantity", keys=SERIES_KEYS) -> DataFrame:
    """Mark each row of a series as training or test under the per-series time split."""
    pos = with_positions(weekly, keys)
    pos = pos.withColumn("train_size", train_size_expr(F.col("_n"), train_frac, min_train))
    return pos.select(
        *keys, "week_start", target, "row_no", "train_size", (F.col("row_no") > F.col("train_size")).alias("is_test")
    )


class EmptyTestSetError(ValueError):
    """A split left no test rows."""


def global_cutoff_week(rows: DataFrame, train_frac: float = 0.75):
    """The week holding the row at zero-based position floor(frac * N) in week order.

    Counts per week are bounded by the calendar, so the running total over them
    is a tiny window; only the cutoff date comes back to the driver.
    """
    per_week = rows.groupBy("week_start").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy(F.lit(0))
    marked = per_week.withColumns({"_cum": F.sum("_c").over(running), "_all": F.sum("_c").over(total)})
    cut = marked.where(F.col("_cum") > F.floor(F.col("_all") * F.lit(train_frac))).agg(F.min("week_start")).first()[0]
    if cut is None:
        raise EmptyTestSetError("the global split leaves no test rows")
    return cut


def global_time_split(rows: DataFrame, train_frac: float = 0.75, keys=SERIES_KEYS) -> DataFrame:
    """Rows on or after the cutoff week are test; no week is split."""
    cut = global_cutoff_week(rows, train_frac)
    return rows.select(*keys, "week_start", (F.col("week_start") >= F.lit(cut)).alias("is_test"))


def packed_series(rows: DataFrame, *columns: str) -> DataFrame:
    """One row per series and its ``train_size``, with ``columns`` as arrays in the order of their values, first column first."""
    weeks = F.sort_array(F.collect_list(F.struct(*columns))).alias("weeks")
    packed = rows.groupBy(*SERIES_KEYS, "train_size").agg(weeks)
    return packed.select(*SERIES_KEYS, "train_size", *[F.col("weeks")[c].alias(c) for c in columns])


def tested_weeks(fitted: DataFrame, known: list[str], forecasts: list[str]) -> DataFrame:
    """A row per test week of packed series: its ``step`` from 1, ``known`` arrays of all weeks, ``forecasts`` of the test weeks."""
    tested = [F.slice(c, F.col("train_size") + 1, F.size(forecasts[0])).alias(c) for c in known]
    others = [c for c in fitted.columns if c not in (*known, *forecasts)]
    weeks = fitted.select(*others, F.posexplode(F.arrays_zip(*tested, *forecasts)).alias("_at", "_week"))
    return weeks.select(*others, (F.col("_at") + 1).alias("step"), *[F.col("_week")[c].alias(c) for c in (*known, *forecasts)])
