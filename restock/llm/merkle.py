"""Merkle manifest: one digest for a dataset, and for every row a proof that it belongs to it.

Rows are leaves. Those of a group (a source, say) are ordered and joined to a tree: every three
neighbours' digests are hashed to the digest of their parent, until one is left, the group's
subroot. The subroots are joined in the same way to the root. A row's proof lists the siblings on
its way to the root; with them, anyone can recompute the root from the row alone.

Places in the order come from range partitions and their sizes, so a group may hold any part of
the data. Blocks of neighbours are then hashed some levels at a time. Proofs grow by pointer
jumping: each node starts with its own siblings, and a node that knows the way to its ancestor 1,
2, 4, ... levels up takes over what that ancestor knows. The leaves need as many joins as the
logarithm of the tree's height, not one for each level.

Null counts as a value of its own and sorts first, in groups and in the order. Rows equal in
group, order and digest are leaves of their own; which of them comes first makes no difference.
An empty table has no leaves and no root. All columns of a leaf are kept, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restock.sources.storage import new_run_dir

FAN = 3
#: Levels that are hashed at once, from blocks of FAN**STEP neighbours.
STEP = 7
NODE = "tree long, level int, place long, width long, digest binary, left binary, right binary"
NO_SIBLINGS = "cast(array() as array<struct<left:binary,right:binary>>)"
#: Bits of Spark's row numbers that count rows within a partition.
ROW_BITS = 33


def leaf_digest(*values: Column) -> Column:
    """Digest of a row's values: ``-`` for null, else the number of UTF-8 bytes, ``:`` and the value."""
    texts = [v.cast("string") for v in values]
    named = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*named), 256))


def as_text(digest: Column) -> Column:
    """Lowercase hexadecimal text of a digest, or of several in a row."""
    return F.lower(F.hex(digest))


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and the siblings of its proof lead to."""
    joined = lambda node, run: F.sha2(F.concat(as_text(run["left"]), node, as_text(run["right"])), 256)
    return F.unhex(F.aggregate(siblings, as_text(leaf), joined))


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _placed(rows: DataFrame, group: Column, order: Column, path: str) -> tuple[DataFrame, int]:
    """(tree, width, place, digest, row): rows numbered within their group from 0, and the largest width.

    ``rows`` has ``digest`` and ``row``. A tree's number is the place of its first leaf among all.
    """
    keyed = rows.withColumns({"group": group, "order": order})
    keys = ["group", "order", "digest"]
    sorted_ = keyed.repartitionByRange(*keys).sortWithinPartitions(*keys)
    numbered = _stored(sorted_.withColumn("at", F.monotonically_increasing_id()), f"{path}/numbered")
    part = F.shiftrightunsigned("at", ROW_BITS).alias("part")
    sizes = numbered.groupBy(part).agg(F.count("*").alias("size"))
    # One row for each partition.
    before = _stored(sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before")), f"{path}/parts")
    places = numbered.withColumn("part", part).join(before, "part").withColumn(
        "at", F.col("before") + F.col("at").bitwiseAND(F.lit((1 << ROW_BITS) - 1)))
    trees = _stored(places.groupBy("group").agg(F.min("at").alias("tree"), F.count("*").alias("width")), f"{path}/trees")
    rows = places.join(trees.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of")))
    widest = trees.agg(F.max("width")).first()[0] or 0
    return rows.select("tree", "width", (F.col("at") - F.col("tree")).alias("place"), "digest", "row"), widest


def _climb(block: pa.Table, step: int) -> pa.Table:
    """The nodes up to ``step`` levels above a block of neighbours, and the siblings beside each.

    Nodes without ``left`` and ``right`` are those on which the next levels build, or roots.
    """
    block = block.sort_by("place")
    tree, level, first, width = (block.column(c)[0].as_py() for c in ("tree", "level", "place", "width"))
    nodes, found = block.column("digest").to_pylist(), []
    for _ in range(step):
        if width == 1:
            break
        runs = [nodes[i : i + FAN] for i in range(0, len(nodes), FAN)]
        for i, node in enumerate(nodes):
            run, at = runs[i // FAN], i % FAN
            found.append((tree, level, first + i, width, node, b"".join(run[:at]), b"".join(run[at + 1 :])))
        nodes = [sha256(b"".join(run).hex().encode()).digest() for run in runs]
        level, first, width = level + 1, first // FAN, -(-width // FAN)
    found.extend((tree, level, first + i, width, node, None, None) for i, node in enumerate(nodes))
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    names = [column.split()[0] for column in NODE.split(", ")]
    return pa.table([pa.array(column, kind) for column, kind in zip(zip(*found), types)], names=names)


def _built(leaves: DataFrame, widest: int, step: int, path: str) -> tuple[DataFrame, DataFrame]:
    """The nodes that have a parent, with their siblings, and the roots (tree, root)."""
    rows, parts = leaves.select("tree", F.lit(0).alias("level"), "place", "width", "digest"), []
    while not parts or widest > 1:
        block = F.expr(f"place div {FAN**step}L")
        parts.append(_stored(rows.groupBy("tree", block).applyInArrow(lambda rows: _climb(rows, step), NODE), f"{path}/nodes{len(parts)}"))
        rows, widest = parts[-1].where("left is null and width > 1"), -(-widest // FAN**step)
    nodes = reduce(DataFrame.unionByName, parts)
    siblings = F.array(F.struct("left", "right")).alias("siblings")
    return (nodes.where("left is not null").select("tree", "level", "place", siblings),
            nodes.where("left is null and width = 1").select("tree", F.col("digest").alias("root")))


def _jump(rows: DataFrame, nodes: DataFrame, reach: int) -> DataFrame:
    """``rows``, which know the way ``reach`` levels up, with what the nodes there know added."""
    ahead = nodes.select("tree", (F.col("level") - reach).alias("level"), F.col("place").alias("up"), F.col("siblings").alias("more"))
    joined = rows.withColumn("up", F.expr(f"place div {FAN**reach}L")).join(ahead, ["tree", "level", "up"], "left")
    return joined.withColumn("siblings", F.concat("siblings", F.coalesce("more", F.expr(NO_SIBLINGS)))).drop("up", "more")


def _proved(rows: DataFrame, group: Column, order: Column, step: int, path: str) -> tuple[DataFrame, DataFrame]:
    """(tree, row, siblings): the siblings on each row's way to its tree's root; and the roots (tree, root)."""
    leaves, widest = _placed(rows, group, order, path)
    nodes, roots = _built(leaves, widest, step, path)
    own = nodes.where("level = 0").drop("level")
    proofs = leaves.select("tree", "place", "row").join(own, ["tree", "place"], "left").withColumns(
        {"level": F.lit(0), "siblings": F.coalesce("siblings", F.expr(NO_SIBLINGS))})
    reach, nodes = 1, nodes.where("level > 0")
    while FAN**reach < widest:
        proofs = _jump(proofs, nodes.where(F.col("level") == reach), reach)
        # From here on, only every second level is jumped from.
        lower, upper = (nodes.where(F.col("level") % (2 * reach) == at) for at in (0, reach))
        nodes = _stored(_jump(lower, upper, reach), f"{path}/reach{2 * reach}")
        reach *= 2
    return proofs.select("tree", "row", "siblings"), _stored(roots, f"{path}/roots")


def manifest(leaves: DataFrame, group: str, order: str, step: int = STEP) -> DataFrame:
    """(row, subroot, root, siblings): each leaf with its proof.

    ``leaves`` has ``leaf``, the digest of a row, besides the columns named by ``group`` and
    ``order`` and any others; all are returned in ``row``. ``siblings`` lists, from the leaf to the
    root, the digests to the left and right of the node in its run. ``step`` levels are hashed at once.
    """
    path = new_run_dir(leaves.sparkSession, "manifest")
    rows = _stored(leaves.select(F.col("leaf").alias("digest"), F.struct("*").alias("row")), f"{path}/leaves")
    proofs, subroots = _proved(rows, F.col("row")[group], F.col("row")[order], step, f"{path}/rows")
    # Trees are numbered in the order of their groups.
    above, roots = _proved(subroots.select(F.col("root").alias("digest"), F.struct("tree", "root").alias("row")),
                           F.lit(0), F.col("row.tree"), step, f"{path}/groups")
    groups = above.join(roots, "tree").select(
        "row.tree", F.col("row.root").alias("subroot"), "root", F.col("siblings").alias("above"))
    return proofs.join(_stored(groups, f"{path}/roots"), "tree").select(
        "row", "subroot", "root", F.concat("siblings", "above").alias("siblings"))
