"""Byte-level BPE encoding and decoding with a public rank file.

A text is cut into pieces by the vocabulary's split pattern, and in each piece the
adjacent pair of the lowest rank, the leftmost on a tie, is merged until none is left. A
segment tree over a piece's byte positions holds the lowest pair of every range: its root
names the next merge, and a merge updates three leaves and their ancestors. Pieces of
similar length share one array of trees, so numpy advances thousands of them at once.

A null text counts as empty and has no tokens; decoding a null list gives empty bytes.
Other columns are kept, but for one with the output's name, which is replaced.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters whose pieces are encoded together.
BLOCK = 1 << 20
#: Pieces whose ids an encoder remembers; beyond that it starts anew.
REMEMBERED = 1 << 18
#: Rows that are encoded or decoded at once.
ROWS = 256
NONE = np.iinfo(np.int64).max


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file on the driver (base64 token and rank per line), in rank order."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = {int(rank): base64.b64decode(token) for token, rank in pairs}
    if sorted(tokens) != list(range(len(tokens))):
        raise ValueError("ranks must run from 0 without a gap")
    return [tokens[i] for i in range(len(tokens))]


class Numbering(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class Encoder:
    """Encodes texts with one vocabulary."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self.pattern = regex.compile(pattern)
        self.whole = {token: i for i, token in enumerate(tokens)}
        self.of_byte = np.array([self.whole[bytes([b])] for b in range(256)])
        self.base = len(tokens)
        pairs = {}
        for rank, token in enumerate(tokens):
            for cut in range(1, len(token)):
                left, right = self.whole.get(token[:cut]), self.whole.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.base + right] = rank
        self.pairs = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)
        self._forget()

    def _forget(self) -> None:
        self.number = Numbering()
        self.known = self.starts = self.counts = np.zeros(0, np.int64)

    def _learn(self) -> None:
        """Encode the pieces numbered since the last call."""
        new = list(islice(self.number, len(self.starts), None))
        known, starts, counts = self._encode_pieces(new)
        self.starts = np.concatenate([self.starts, starts + len(self.known)])
        self.counts = np.concatenate([self.counts, counts])
        self.known = np.concatenate([self.known, known])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each adjacent pair, NONE where it isn't a token."""
        wanted = left * self.base + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.ranks[at], NONE)

    def _merge(self, pieces: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces of at most ``width`` bytes, a power of two: a row each, -1 where a byte was merged away."""
        lengths = np.array([len(p) for p in pieces])
        row = np.repeat(np.arange(len(pieces)), lengths)
        place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        ids = np.full((len(pieces), width + 1), -1, np.int64)
        ids[row, place] = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, width + 2), (len(pieces), 1))
        before = after - 2
        tree = np.full((len(pieces), 2 * width), NONE)
        rank = self._rank(ids[:, :-1], ids[:, 1:])
        rank[(ids[:, :-1] < 0) | (ids[:, 1:] < 0)] = NONE
        tree[:, width:] = np.where(rank == NONE, NONE, rank * width + np.arange(width))
        for level in range(width.bit_length() - 2, -1, -1):
            low, high = 1 << level, 2 << level
            tree[:, low:high] = np.minimum(tree[:, 2 * low : 2 * high : 2], tree[:, 2 * low + 1 : 2 * high : 2])
        rows = np.flatnonzero(tree[:, 1] < NONE)
        while len(rows):
            merged, at = np.divmod(tree[rows, 1], width)
            gone = after[rows, at]
            following, previous = after[rows, gone], before[rows, at]
            ids[rows, at], ids[rows, gone] = merged, -1
            after[rows, at] = following
            before[rows, np.minimum(following, width)] = at
            self._set(tree, rows, gone, np.full(len(rows), NONE), width)
            self._set(tree, rows, at, self._pair(ids, rows, at, np.minimum(following, width), width), width)
            some = previous >= 0
            if some.any():
                left = previous[some]
                self._set(tree, rows[some], left, self._pair(ids, rows[some], left, at[some], width), width)
            rows = rows[tree[rows, 1] < NONE]
        return ids[:, :-1], lengths

    def _pair(self, ids: np.ndarray, rows: np.ndarray, left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
        second = ids[rows, right]
        rank = np.where(second < 0, NONE, self._rank(ids[rows, left], second))
        return np.where(rank == NONE, NONE, rank * width + left)

    @staticmethod
    def _set(tree: np.ndarray, rows: np.ndarray, at: np.ndarray, value: np.ndarray, width: int) -> None:
        flat, root = tree.reshape(-1), rows * (2 * width)
        node = at + width
        flat[root + node] = value
        while node[0] > 1:
            value = np.minimum(value, flat[root + (node ^ 1)])
            node = node >> 1
            flat[root + node] = value

    def _encode_pieces(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids of all pieces in one array, with each piece's start and number of ids."""
        pieces = [text.encode() for text in texts]
        starts, counts = np.zeros(len(pieces), np.int64), np.ones(len(pieces), np.int64)
        found, size = [], 0
        by_width: dict[int, list[int]] = {}
        whole = [(i, self.whole[p]) for i, p in enumerate(pieces) if p in self.whole]
        if whole:
            at, ids = np.array(whole).T
            starts[at], size = np.arange(len(at)), len(at)
            found.append(ids)
        for i, piece in enumerate(pieces):
            if piece not in self.whole:
                by_width.setdefault(1 << (len(piece) - 1).bit_length(), []).append(i)
        for width, members in by_width.items():
            for first in range(0, len(members), step := max(BLOCK // (8 * width), 1)):
                at = np.array(members[first : first + step])
                ids, _ = self._merge([pieces[i] for i in at], width)
                counts[at] = (ids >= 0).sum(axis=1)
                starts[at] = size + np.cumsum(counts[at]) - counts[at]
                found.append(ids[ids >= 0])
                size += len(found[-1])
        return np.concatenate(found) if found else np.zeros(0, np.int64), starts, counts

    def encode_batch(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the offset where each text's ids begin and end."""
        ids, ends, first = [], [0], 0
        while first < len(texts):
            last, chars = first, 0
            while last < len(texts) and (last == first or chars + len(texts[last]) <= BLOCK):
                chars += len(texts[last])
                last += 1
            if len(self.number) > REMEMBERED:
                self._forget()
            orders = []
            for text in texts[first:last]:
                pieces = self.pattern.findall(text)
                orders.append(np.fromiter(map(self.number.__getitem__, pieces), np.int64, len(pieces)))
            self._learn()
            order = np.concatenate(orders)
            each = self.counts[order]
            past = np.cumsum(each)
            total = int(past[-1]) if len(past) else 0
            ids.append(self.known[np.repeat(self.starts[order] - (past - each), each) + np.arange(total)].astype(np.int32))
            past = np.concatenate([[0], past])
            ends.extend((ends[-1] + past[np.cumsum([len(o) for o in orders])]).tolist())
            first = last
        return np.concatenate(ids) if ids else np.zeros(0, np.int32), np.array(ends, np.int64)


def _slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The rows of all batches, few at a time, so that results stay small next to the input."""
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            yield batch.slice(start, ROWS)


@lru_cache(maxsize=2)
def _encoder(tokens: tuple[bytes, ...]) -> Encoder:
    return Encoder(list(tokens))


def encode(text: Column, tokens: list[bytes], session: SparkSession) -> Column:
    """The text's token ids, as an array."""
    shared = session.sparkContext.broadcast(tuple(tokens))

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(shared.value)
        for part in _slices(batches):
            ids, ends = encoder.encode_batch([t or "" for t in part.to_pylist()])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))

    return encoded(text)


def decode(ids: Column, tokens: list[bytes], session: SparkSession) -> Column:
    """The bytes that a list of token ids stands for."""
    shared = session.sparkContext.broadcast(tokens)

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = pa.array(shared.value, pa.binary())
        for batch in _slices(batches):
            # Taken in a row, the tokens' bytes lie side by side; only the rows' ends are new.
            taken = vocabulary.take(batch.flatten())
            ends = np.concatenate([[0], np.cumsum(batch.value_lengths().fill_null(0))])
            starts = np.frombuffer(taken.buffers()[1], np.int32, len(taken) + 1) if len(taken) else np.zeros(1, np.int32)
            rows = pa.py_buffer(starts[ends.astype(np.int64)].astype(np.int32))
            yield pa.BinaryArray.from_buffers(pa.binary(), len(batch), [None, rows, taken.buffers()[2] or pa.py_buffer(b"")])

    return decoded(ids)
