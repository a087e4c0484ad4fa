"""Near duplicates by SimHash: fingerprints that differ in few bits.

A fingerprint has 64 bits; each says whether most of a text's shingle hashes have that bit
set. Fingerprints with at most four differing bits are linked. Cut into three segments,
two such fingerprints have a segment with at most one differing bit, so they agree on that
segment once the right bit is left out. Every distinct fingerprint is therefore indexed
under its 64 variants with one bit of one segment left out, equal variants are joined, and
the bit distance of each pair found is checked.

Null and blank texts have fingerprint 0 and are linked like any other. Rows with equal
fingerprints are one node of the graph, so copies never multiply. Rows with a null id get
the component of their fingerprint. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_digest

from restock.llm.components import connected_components
from restock.sources.storage import ensure_checkpoint_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
SEGMENTS = ((0, 21), (21, 42), (42, 64))
PIECE = 1 << 14


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the lower-cased text's word shingles, as a signed number."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    count = max(len(tokens) - words + 1, 1)
    shingles = zip(*(tokens[i:] for i in range(words))) if len(tokens) >= words else [tokens]
    hashes = map(xxh64_digest, map(b" ".join, shingles), repeat(42))
    ones = np.zeros(64, np.int64)
    while piece := b"".join(islice(hashes, PIECE)):
        ones += np.unpackbits(np.frombuffer(piece, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


@F.arrow_udf(LongType())
def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.array([fingerprint(t.as_py()) for t in batch], pa.int64())


def _mask(start: int, end: int) -> int:
    value = ((1 << (end - start)) - 1) << start
    return value - (1 << 64) if value >= 1 << 63 else value


def variants(print_column: str) -> Column:
    """All variants of a fingerprint's segments with one bit left out, each with that bit's number."""
    bits = F.col(print_column)
    return F.array(*[
        F.shiftleft(F.shiftrightunsigned(bits.bitwiseAND(F.lit(_mask(start, end) & ~_mask(bit, bit + 1))), start), 6)
        .bitwiseOR(F.lit(bit)) for start, end in SEGMENTS for bit in range(start, end)])


def _first_shared(difference: Column) -> Column:
    """The bit number under which a pair is reported, of the several variants it may share."""
    found = F.lit(None).cast("int")
    for start, end in reversed(SEGMENTS):
        inside = difference.bitwiseAND(F.lit(_mask(start, end)))
        # One differing bit is a power of two; the bits below it number its place.
        place = F.bit_count(F.when(inside == 0, F.lit((1 << start) - 1)).otherwise(inside - 1))
        found = F.when(F.bit_count(inside) <= 1, place).otherwise(found)
    return found


def links(prints: DataFrame) -> DataFrame:
    """(a, b): distinct fingerprints of ``prints`` (print) at most four bits apart, each pair once."""
    keyed = prints.select("print", F.explode(variants("print")).alias("variant"))
    left, right = keyed.select(F.col("print").alias("a"), "variant"), keyed.select(F.col("print").alias("b"), "variant")
    difference = F.col("a").bitwiseXOR(F.col("b"))
    close = (F.col("a") < F.col("b")) & (F.bit_count(difference) <= MAX_BITS)
    return left.join(right, (left.variant == right.variant) & close
                     & (_first_shared(difference) == left.variant.bitwiseAND(F.lit(63)))).select("a", "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row; a component is named by its smallest doc_id."""
    ensure_checkpoint_dir(docs.sparkSession)
    printed = docs.select("doc_id", fingerprints("text").alias("print")).checkpoint()
    nodes = printed.groupBy("print").agg(F.min("doc_id").alias("first")).checkpoint()
    linked = connected_components(links(nodes)).select(F.col("node").alias("print"), "component")
    named = nodes.join(linked, "print", "left").withColumn("component", F.coalesce("component", "print"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(smallest, "component").select("print", "component_id")
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return printed.join(named, "print").select("doc_id", digits.alias("fingerprint"), "component_id")
