"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.sources.storage import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node reachable.

    Alternating star contraction: every node hands its smallest neighbour to its larger
    neighbours, then to its smaller ones, until each node links to its component's
    smallest node alone. That takes about log(nodes) rounds, whatever the shape. Minimums
    are combined before each shuffle, so a node with very many links stays cheap.
    Links to itself, repeated links and links with a null end are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = (both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        links = (large.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
                 .unionByName(smallest.select("a", F.col("least").alias("b"))).distinct().checkpoint())
