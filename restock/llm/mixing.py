"""Mixing sources to target weights under a token budget.

Documents hang on a tree, for example domain, language, source. The budget runs down the
tree: siblings share their parent's tokens by weight. A node can give at most its supply
times the allowed number of epochs; what it lacks goes to its siblings first, and only what
a whole branch lacks goes to the branches beside it. Each leaf then takes whole epochs and,
from the next epoch's shuffled order, the longest run of first documents that fits.

Shares are exact for every tree (the fill level comes from running sums), and the cut
in a leaf is found through small slices of its order, so a leaf may hold any part of
the data. Everything runs as DataFrame operations.

Documents are weighed by a token count that the caller gives, or else by their UTF-8 bytes,
which hold in scripts that don't put blanks between words.

A null level value forms a branch of its own. Null texts have no tokens. Rows that repeat a
doc_id in a leaf are taken or left together. A node with weight 0 gets nothing. A column
named like the output ``epoch`` is replaced; other columns are kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restock.sources.storage import ensure_checkpoint_dir, new_run_dir

#: Documents per slice of a leaf's order, on average.
SLICE = 4096


def _weight(path: list[str], weights: dict[str, float]) -> Column:
    """Weight of a node by its path (values joined by ``/``), 1 where none is given."""
    if not weights:
        return F.lit(1.0)
    table = F.create_map(*[F.lit(x) for k, w in weights.items() for x in (k, float(w))])
    return F.coalesce(F.try_element_at(table, F.concat_ws("/", *path)), F.lit(1.0))


def budget_shares(supply: DataFrame, levels: list[str], weights: dict[str, float], budget: float | Column,
                  max_epochs: float) -> DataFrame:
    """The leaves of ``supply`` (levels, tokens) with ``share``, the tokens each gives to the mix."""
    used = reduce(Column.__and__, [_weight(levels[: i + 1], weights) > 0 for i in range(len(levels))])
    leaves = supply.withColumn("capacity", F.when(used, F.col("tokens") * float(max_epochs)).otherwise(0.0))
    shares = leaves.agg(F.least(F.lit(budget).cast("double") if not isinstance(budget, Column) else budget,
                                F.sum("capacity")).alias("share")).withColumn("root", F.lit(0))
    for depth in range(1, len(levels) + 1):
        parents, path = ["root", *levels[: depth - 1]], levels[:depth]
        nodes = leaves.groupBy(*path).agg(F.sum("capacity").alias("capacity")).withColumns(
            {"root": F.lit(0), "weight": _weight(path, weights)})
        nodes = nodes.join(shares, parents).withColumn(
            "fill", F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(0.0))
        order = Window.partitionBy(*parents).orderBy("fill", levels[depth - 1])
        before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        after = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        level = F.when(after > 0, (F.col("share") - before) / after).otherwise(0.0)
        # Nodes below the fill level give all they have; the level is that of the first node above it.
        nodes = nodes.withColumn("level", level).withColumn(
            "level", F.max(F.when(F.col("fill") > F.col("level"), F.col("level"))).over(Window.partitionBy(*parents)))
        share = F.least("capacity", F.coalesce(F.col("level") * F.col("weight"), F.col("capacity")))
        shares = nodes.select("root", *path, share.alias("share"))
    return leaves.drop("capacity").join(shares.drop("root"), levels)


def mix(docs: DataFrame, levels: dict[str, Column], weights: dict[str, float], budget_part: float = 1.0,
        max_epochs: int = 2, seed: int = 0, tokens: Column | None = None) -> DataFrame:
    """The documents of the mix, one row for each epoch that takes them, with ``epoch`` from 1.

    ``levels`` names the tree's levels from the top, with the column each comes from.
    ``budget_part`` is the mix's size as a part of all tokens. ``tokens`` is the number of tokens
    of a document, its UTF-8 bytes by default.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    names = [f"_level{i}" for i in range(len(levels))]
    leaf = {n: F.coalesce(c.cast("string"), F.lit("")) for n, c in zip(names, levels.values())}
    key = lambda epoch: F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, F.col("doc_id")), 1)
    size = F.coalesce(F.octet_length("text") if tokens is None else tokens, F.lit(0)).cast("long")
    measured = docs.select("doc_id", size.alias("tokens"), *[c.alias(n) for n, c in leaf.items()]).checkpoint()
    supply = measured.groupBy(*names).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n"))
    total = measured.agg(F.sum("tokens")).first()[0] or 0
    shares = budget_shares(supply, names, weights, total * budget_part, max_epochs)
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("share") / F.col("tokens") + 1e-9)).otherwise(0).cast("int")
    plan = shares.withColumn("whole", whole).select(
        *names, "whole", (F.col("share") - F.col("whole") * F.col("tokens")).alias("rest"),
        F.ceil(F.col("n") / SLICE).alias("slices")).checkpoint()
    part = lambda: F.floor(F.col("key") / float(1 << 63) * F.col("slices")).cast("long")
    ordered = (measured.join(plan, names).withColumn("key", key(F.col("whole") + 1)).withColumn("slice", part()))
    slices = ordered.groupBy(*names, "slice", "rest").agg(F.sum("tokens").alias("sum"))
    running = Window.partitionBy(*names).orderBy("slice")
    cut = (slices.withColumn("past", F.sum("sum").over(running)).where(F.col("past") > F.col("rest") + 1e-6)
           .groupBy(*names).agg(F.min(F.struct("slice", (F.col("past") - F.col("sum")).alias("before"))).alias("cut")))
    # Only the slice in which the budget ends is put in order document by document.
    last = ordered.join(cut, names).where(F.col("slice") == F.col("cut.slice"))
    taken = last.withColumn("past", F.col("cut.before") + F.sum("tokens").over(Window.partitionBy(*names).orderBy("key")))
    ends = taken.groupBy(*names).agg(F.first("cut.slice").alias("last_slice"),
                                     F.max(F.when(F.col("past") <= F.col("rest") + 1e-6, F.col("key"))).alias("last_key"))
    # Written and read again, the plan has a known size, from which Spark chooses the join.
    path = new_run_dir(spark, "mix") + "/plan"
    plan.join(ends, names, "left").write.parquet(path)
    taken_again = (F.col("last_slice").isNull() & (F.col("rest") > 1e-6)) | (F.col("slice") < F.col("last_slice")) | (
        (F.col("slice") == F.col("last_slice")) & (F.col("key") <= F.col("last_key")))
    kept = [c for c in docs.columns if c != "epoch"]
    documents = docs.select(F.struct(*kept).alias("row"), "doc_id", *[c.alias(n) for n, c in leaf.items()])
    chosen = (documents.join(spark.read.parquet(path), names)
              .withColumn("key", key(F.col("whole") + 1)).withColumn("slice", part())
              .withColumn("epochs", F.col("whole") + F.coalesce(taken_again, F.lit(False)).cast("int")))
    return chosen.where("epochs > 0").select("row.*", F.explode(F.sequence(F.lit(1), F.col("epochs"))).alias("epoch"))
