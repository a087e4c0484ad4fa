import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from restock.llm import merkle, queries


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """Root of a list of digests, and for each the (left, right) siblings on its way there."""
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        starts = range(0, len(nodes), 3)
        for i in starts:
            run = nodes[i : i + 3]
            for j in range(len(run)):
                for m in members[i + j]:
                    proofs[m].append((run[:j], run[j + 1 :]))
        nodes, members = [digest(*nodes[i : i + 3]) for i in starts], [sum(members[i : i + 3], []) for i in starts]
    return nodes[0], proofs


def expected(docs):
    groups = {}
    for r in docs:
        groups.setdefault((r.source is not None, (r.source or "").encode()), []).append(r)
    groups = [sorted(groups[k], key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r, r.text))) for k in sorted(groups)]
    trees = [tree([leaf(r, r.text) for r in rows]) for rows in groups]
    root, above = tree([subroot for subroot, _ in trees])
    for rows, (subroot, proofs), upper in zip(groups, trees, above):
        for r, lower in zip(rows, proofs):
            lost = r.text is not None and r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 2 == 0
            node = leaf(r, r.text.replace("\n", "") if lost else r.text)
            for left, right in lower + upper:
                node = digest(*left, node, *right)
            path = digest(*[d for left, right in lower + upper for d in left + right])
            yield r.doc_id, leaf(r, r.text), subroot, root, path, node, node == root


def sorted_rows(rows):
    return sorted(map(tuple, rows), key=str)


def test_manifest_equals_a_tree_built_in_place(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").collect()
    assert sorted_rows(queries.document_manifest(spark, odd_dir).collect()) == sorted_rows(expected(docs))


@pytest.mark.parametrize("sizes", [[1], [4, 1, 9, 10, 28], [200]])
def test_trees_of_any_size_and_in_many_blocks(spark, sizes):
    rows = [(g, i, g * 1000 + i, "clash") for g, size in enumerate(sizes) for i in range(size)]
    docs = spark.createDataFrame(rows, "tree long, place long, up long, siblings string").repartition(5)
    proofs = merkle.manifest(docs.withColumn("leaf", merkle.leaf_digest(F.col("up"))), "tree", "place", step=2)
    folded = merkle.fold(F.col("row.leaf"), F.col("siblings"))
    found = proofs.select(merkle.as_text(F.col("root")).alias("root"), merkle.as_text(folded).alias("folded"))
    subroots = [tree([digest(f"{len(str(n))}:{n}") for n in range(g * 1000, g * 1000 + size)])[0] for g, size in enumerate(sizes)]
    assert {(r.root, r.folded) for r in found.collect()} == {(tree(subroots)[0],) * 2} and found.count() == len(rows)
