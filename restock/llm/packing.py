"""Packing tokenised documents into training sequences of one length.

Each partition keeps a bounded number of windows open. A document goes to the window that it fills
best; a full one is emitted. If no window has room and no more may be opened, the start of the
document fills up the fullest one, which is emitted, and the rest is placed anew. What is left open
at the end of the partitions is packed again, the leftovers of some partitions at a time, until a
single task closes the last windows. So memory and the last task's work are bounded at any size.

Sequences are as long as the window, or shorter by a gap in which no sensible piece fits. The very
last tokens make sequences whose lengths are powers of two, which need no padding.

A null text counts as empty; like every document, it ends with the end token. Rows that repeat a
doc_id are documents of their own. Other columns are ignored. An empty table has no sequences.
"""

from __future__ import annotations

import os
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from restock.llm.byte_bpe import Encoder
from restock.llm.word_merges import WIDTHS, WordMerges
from restock.sources.storage import new_run_dir

LENGTH = 4096
OPEN_WINDOWS = 64
#: Tokens that a piece must have for a gap to be filled with it.
LEAST_GAP = 16
#: Partitions, or groups of them, whose leftovers are packed together.
MERGED = 32
#: Documents that are encoded at once, and pieces that are returned at once.
ROWS = 256
#: Words without their punctuation whose ids an encoder remembers; beyond that it starts anew.
PARTS = 1 << 19
ENDINGS = ".,;:!?)$%*#"
#: Below it, lower case and composed forms of Latin letters are plain.
BEYOND_LATIN = "\u0180"
WIDTH = 4  # bytes of a token id
#: A sequence's number holds the round of packing, the partition or group, and a count from 0.
SEQUENCE_BITS, ROUND_SHIFT = 32, 58


class Piece(NamedTuple):
    """Consecutive tokens of a document; ``ids`` are little-endian 32-bit numbers."""

    doc_id: object
    start: int
    ids: bytes
    doc_tokens: int

    def cut(self, tokens: int) -> tuple[Piece, Piece | None]:
        """The first tokens, and what is left of the piece."""
        if tokens * WIDTH >= len(self.ids):
            return self, None
        return (self._replace(ids=self.ids[: tokens * WIDTH]),
                self._replace(ids=self.ids[tokens * WIDTH :], start=self.start + tokens))


class Windows:
    """Windows that are being filled, the fullest first."""

    def __init__(self, length: int = LENGTH, limit: int = OPEN_WINDOWS):
        self.length, self.limit = length, limit
        self.gaps: list[int] = []
        self.held: list[list[Piece]] = []

    def add(self, piece: Piece | None) -> Iterator[list[Piece]]:
        """Place a piece; yields the sequences that are finished."""
        while piece:
            at = bisect_left(self.gaps, min(len(piece.ids) // WIDTH, self.length))
            if at < len(self.gaps):
                gap, window = self.gaps.pop(at), self.held.pop(at)
            elif len(self.gaps) < self.limit:
                gap, window = self.length, []
            else:
                gap, window = self.gaps.pop(0), self.held.pop(0)
            part, piece = piece.cut(gap)
            window.append(part)
            gap -= len(part.ids) // WIDTH
            if gap < LEAST_GAP:
                yield window
            else:
                at = bisect_left(self.gaps, gap)
                self.gaps.insert(at, gap)
                self.held.insert(at, window)

    def close(self) -> Iterator[list[Piece]]:
        """Join what is open to whole sequences, and cut the rest into powers of two."""
        left = sum(self.length - gap for gap in self.gaps)
        pieces, piece = (piece for window in self.held for piece in window), None
        while left:
            room = min(self.length, 1 << (left.bit_length() - 1))
            left -= room
            window = []
            while room:
                part, piece = (piece or next(pieces)).cut(room)
                window.append(part)
                room -= len(part.ids) // WIDTH
            yield window


class Blanks:
    """Finds the words between spaces and line breaks; other blanks are rare and left to the tokenizer."""

    @staticmethod
    def findall(text: str) -> list[str]:
        return text.replace("\n", " ").split(" ")


class WordEncoder(Encoder):
    """Encodes texts with a tokenizer that ignores blanks and case, each distinct word once."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True  # their names in a text are text
        self.merges = WordMerges(tokenizer)
        self.pattern = Blanks
        self.parts: dict[str, bytes] = {}
        self._forget()

    def _encode_pieces(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = list(map(_stem_and_end, texts))
        if len(self.parts) > PARTS:
            self.parts = {}
        new = set(chain.from_iterable(words)).difference(self.parts)
        # Words of few Latin letters, by far the most, are merged together; the tokenizer takes the others.
        short = [part for part in new if _is_short_word(part)]
        self.parts.update(zip(short, self.merges.encode([part.lower().encode() for part in short])))
        others = list(new.difference(short))
        encoded = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        self.parts.update((part, array("q", e.ids).tobytes()) for part, e in zip(others, encoded))
        found = [self.parts[stem] + self.parts[end] for stem, end in words]
        counts = np.fromiter(map(len, found), np.int64, len(found)) // 8
        return np.frombuffer(b"".join(found), np.int64), np.cumsum(counts) - counts, counts


def _is_short_word(part: str) -> bool:
    # None of these letters takes more than two bytes; the dotted capital I becomes two characters in lower case.
    return (part.isalpha() and 2 * len(part) <= WIDTHS[-1]
            and (part.isascii() or (max(part) < BEYOND_LATIN and "\u0130" not in part)))


def _stem_and_end(word: str) -> tuple[str, str]:
    """A word and the punctuation after it, which are encoded alike together and apart."""
    if word.isalpha():
        return word.lower() if word.isascii() else word, ""
    stem = word.rstrip(ENDINGS)
    # In lower case, this one letter ends in a mark that belongs to the punctuation.
    if not stem or not stem[-1].isalnum() or stem[-1] == "\u0130":
        stem = word
    return stem.lower() if stem.isascii() else stem, word[len(stem) :]


@lru_cache(maxsize=2)
def _encoder(tokenizer: str) -> WordEncoder:
    return WordEncoder(tokenizer)


def _rows(sequences: Iterator[tuple[list[Piece], bool]], group: int, first: int, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Rows of sequences, numbered from ``first``; those still open are to be packed again."""
    def batch() -> pa.RecordBatch:
        types = (kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int64())
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "open", "group"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    rows: list[tuple] = []
    for number, (window, is_open) in enumerate(sequences, first):
        offset = 0
        for doc_id, start, ids, doc_tokens in window:
            length = len(ids) // WIDTH
            rows.append((doc_id, start, length, ids, doc_tokens, number, offset, is_open, group))
            offset += length
        if len(rows) >= ROWS:
            yield batch()
            rows.clear()
    if rows:
        yield batch()


def _packed(pieces: Iterator[Piece], last: bool) -> Iterator[tuple[list[Piece], bool]]:
    """The sequences that the pieces make, and whether each is still open."""
    windows = Windows()
    for piece in pieces:
        for window in windows.add(piece):
            yield window, False
    for window in windows.close() if last else windows.held:
        yield window, not last


def pack(docs: DataFrame, tokenizer: str, end_token: int) -> DataFrame:
    """(doc_id, start, length, ids, doc_tokens, sequence_id, offset) of every piece of every document.

    ``tokenizer`` is the text of a tokenizer's JSON file. ``ids`` holds the piece's token ids as
    little-endian 32-bit numbers; ``start`` and ``offset`` are its places in the document and in
    the sequence, in tokens.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)
    kind = docs.schema["doc_id"].dataType
    arrow, end = to_arrow_type(kind), np.array([end_token], "<u4").tobytes()
    schema = (f"doc_id {kind.simpleString()}, start long, length long, ids binary, doc_tokens long, "
              "sequence_id long, offset long, open boolean, group long")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                ids, ends = encoder.encode_batch([t or "" for t in part.column("text").to_pylist()])
                for doc_id, low, high in zip(part.column("doc_id").to_pylist(), ends.tolist(), ends[1:].tolist()):
                    yield Piece(doc_id, 0, ids[low:high].astype("<u4").tobytes() + end, high - low + 1)

    def first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId()
        yield from _rows(_packed(documents(batches), False), number, number << SEQUENCE_BITS, arrow)

    def again(number: int, last: bool):
        def merged(key: tuple, left: pa.Table) -> pa.Table:
            order = left.select(["doc_id", "start", "ids", "doc_tokens"]).take(
                pc.sort_indices(left, [("sequence_id", "ascending"), ("offset", "ascending")]))
            pieces = (Piece(*row.values()) for batch in order.to_batches() for row in batch.to_pylist())
            group = key[0].as_py()
            first = number << ROUND_SHIFT | group << SEQUENCE_BITS
            return pa.Table.from_batches(_rows(_packed(pieces, last), group, first, arrow))
        return merged

    path, parts = new_run_dir(spark, "packing"), []
    rows = docs.select("doc_id", "text").mapInArrow(first_pass, schema)
    while True:
        rows.write.parquet(f"{path}/{len(parts)}")
        parts.append(spark.read.parquet(f"{path}/{len(parts)}"))
        left = parts[-1].where("open")
        groups = left.agg(F.max("group")).first()[0]
        if groups is None:
            break
        merged = again(len(parts), groups < MERGED)
        rows = left.groupBy(F.expr(f"group div {MERGED}").alias("merged")).applyInArrow(merged, schema)
    return reduce(DataFrame.unionByName, parts).where("not open").drop("open", "group")
