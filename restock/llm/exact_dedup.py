"""Exact duplicates: texts that are equal once blanks are removed.

Every text gets a polynomial fingerprint. Its chunks are hashed independently and combined
by arithmetic: hash(a + b) = hash(a) * base^len(b) + hash(b), so a text of any length needs
the memory of one chunk. Equal fingerprints only propose a group; the members' chunks are
then compared, place by place, by combining the smallest and largest chunk of each place
before any shuffle. Groups in which a place differs are split by their whole digests.

Null counts as empty, and empty texts are equal. Of equal texts the one with the most
characters stays, then the one with the smallest doc_id; of rows that repeat a doc_id and a
text, one stays. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.sources.storage import ensure_checkpoint_dir

BLANKS = b" \t\n\v\f\r"
CHUNK = 1 << 16
#: Prime moduli below 2^31, so that sums of products stay within 64 bits, and a base for each.
MODULI = (2147483647, 2147483629)
BASES = (1103515245, 1220703125)


def _powers(base: int, modulus: int) -> np.ndarray:
    """base^(CHUNK-1) ... base^0; the last n of them weigh the bytes of a chunk of length n."""
    powers = np.ones(1, np.uint64)
    while len(powers) < CHUNK:
        powers = np.concatenate([powers * np.uint64(pow(base, len(powers), modulus)) % np.uint64(modulus), powers])
    return powers


WEIGHTS = tuple(_powers(b, m) for b, m in zip(BASES, MODULI))


def chunk_hash(chunk: bytes) -> tuple[int, int]:
    """Polynomial hash of up to CHUNK bytes under both moduli."""
    values = np.frombuffer(chunk, np.uint8).astype(np.uint64)
    return tuple(int(values @ w[CHUNK - len(values) :]) % m for w, m in zip(WEIGHTS, MODULI))


def combine(left: tuple[int, int], right: tuple[int, int], right_length: int) -> tuple[int, int]:
    """Hash of two joined byte strings from their hashes and the length of the second."""
    return tuple((a * pow(base, right_length, m) + b) % m for a, b, base, m in zip(left, right, BASES, MODULI))


def fingerprint(data: bytes) -> int:
    """62-bit fingerprint of a byte string."""
    total = (0, 0)
    for start in range(0, len(data), CHUNK):
        chunk = data[start : start + CHUNK]
        total = combine(total, chunk_hash(chunk), len(chunk))
    return total[0] << 31 | total[1]


def _normalised(text: str | None) -> bytes:
    return (text or "").encode().translate(None, BLANKS)


def _print_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            text = text.as_py()
            data = _normalised(text)
            rows.append((len(text or ""), len(data), fingerprint(data), sha256(data).digest()))
        columns = list(zip(*rows)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
            ["doc_id", "n_chars", "n_bytes", "print", "digest"])


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for n_bytes, print_, text in zip(*(batch.column(c) for c in ("n_bytes", "print", "text"))):
            data = _normalised(text.as_py())
            for place, start in enumerate(range(0, len(data), CHUNK)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([n_bytes.as_py()]), pa.array([print_.as_py()]), pa.array([place], pa.int64()),
                     pa.array([data[start : start + CHUNK]])], ["n_bytes", "print", "place", "chunk"])


def colliding_prints(docs: DataFrame, printed: DataFrame) -> DataFrame:
    """(n_bytes, print) of groups whose members differ in spite of equal fingerprints."""
    shared = printed.groupBy("n_bytes", "print").count().where("count > 1 and n_bytes > 0").select("n_bytes", "print")
    members = printed.select("doc_id", "n_bytes", "print").join(shared, ["n_bytes", "print"]).distinct()
    chunks = docs.select("doc_id", "text").join(members, "doc_id").select("n_bytes", "print", "text").mapInArrow(
        _chunk_batches, "n_bytes long, print long, place long, chunk binary")
    compared = chunks.groupBy("n_bytes", "print", "place").agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
    return compared.where("low <> high").select("n_bytes", "print").distinct()


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row."""
    ensure_checkpoint_dir(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    printed = docs.select("doc_id", "text").mapInArrow(
        _print_batches, f"doc_id {kind}, n_chars long, n_bytes long, print long, digest binary").withColumn(
        "row", F.monotonically_increasing_id()).checkpoint()
    colliding = colliding_prints(docs, printed).withColumn("differs", F.lit(True))
    # Only members of a colliding group need their digest to tell them apart.
    split = F.when(F.col("differs"), F.col("digest"))
    rows = printed.join(colliding, ["n_bytes", "print"], "left").withColumn("part", F.coalesce(split, F.lit(b"")))
    group = ["n_bytes", "print", "part"]
    best = F.min(F.struct((-F.col("n_chars")).alias("shorter"), "doc_id", "row")).alias("best")
    groups = rows.groupBy(*group).agg(best, F.count("*").alias("group_size"))
    return rows.join(groups, group).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
