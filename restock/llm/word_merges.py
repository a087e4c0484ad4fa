"""Byte-level BPE with word ends, for very many short words at once.

Distinct words are a column each of one array of token ids. In every step, each word merges its pair
of the lowest rank, the leftmost on a tie, and closes the gap; words without a pair left are done.
"""

from __future__ import annotations

import json

import numpy as np

#: Bytes of the longest words that are merged here, by the width of the array they share.
WIDTHS = (8, 16, 32)
PLACES = WIDTHS[-1]
NONE = np.iinfo(np.int32).max


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it can be printed."""
    printed = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printed else next(others)) for b in range(256)]


class WordMerges:
    """The merges of one tokenizer, given as the text of its JSON file."""

    def __init__(self, tokenizer: str):
        model = json.loads(tokenizer)["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        characters = byte_characters()
        self.inner = np.array([vocab[c] for c in characters], np.int32)
        self.final = np.array([vocab[c + end] for c in characters], np.int32)
        self.base = max(vocab.values()) + 1
        pairs = np.array([vocab[a] * self.base + vocab[b] for a, b in model["merges"]], np.int64)
        self.ranks = np.argsort(pairs).astype(np.int32)
        self.pairs = pairs[self.ranks]
        self.merged = np.array([vocab[a + b] for a, b in model["merges"]], np.int32)
        self.inner_pairs, self.final_pairs = (self._byte_pairs(second) for second in (self.inner, self.final))

    def _byte_pairs(self, second: np.ndarray) -> np.ndarray:
        """Rank of each pair of bytes, NONE where it doesn't merge."""
        keys = self._keys(self.inner[:, None], second[None, :], np.int32(0))
        return np.where(keys < NONE, keys // PLACES, NONE)

    def _keys(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank and place of each adjacent pair in one number; NONE where it doesn't merge."""
        wanted = left.astype(np.int64) * self.base + right
        found = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((self.pairs[found] == wanted) & (right >= 0), self.ranks[found] * PLACES + at, NONE)

    def _merge(self, words: list[bytes], width: int) -> np.ndarray:
        """Ids of words of at most ``width`` bytes, a column each, -1 after the last."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer(b"".join(word.ljust(width, b"\0") for word in words), np.uint8).reshape(-1, width).T
        place = np.arange(width, dtype=np.int32)[:, None]
        done = np.full((width + 1, len(words)), -1, np.int32)
        done[:-1] = np.where(place < lengths - 1, self.inner[text], np.where(place == lengths - 1, self.final[text], -1))
        first = np.where(place[:-1] < lengths - 2, self.inner_pairs[text[:-1], text[1:]], self.final_pairs[text[:-1], text[1:]])
        keys = np.full((width + 1, len(words)), NONE, np.int32)
        keys[:-2] = np.where((place[:-1] < lengths - 1) & (first < NONE), first * PLACES + place[:-1], NONE)
        rows, ids = np.arange(len(words)), done
        while True:
            best = keys.min(axis=0)
            going = best < NONE
            if not going.all():
                done[:, rows[~going]] = ids[:, ~going]
                if not going.any():
                    return done[:-1]
                rows, ids, keys, best = rows[going], ids[:, going], keys[:, going], best[going]
            rank, at = np.divmod(best, PLACES)
            each = np.arange(len(rows))
            # What follows the pair moves up by one place.
            moved = np.where(keys[1:] < NONE, keys[1:] - 1, NONE)
            keys[:-1] = np.where(place >= at, moved, keys[:-1])
            ids[:-1] = np.where(place > at, ids[1:], ids[:-1])
            ids[at, each] = self.merged[rank]
            keys[at, each] = self._keys(ids[at, each], ids[at + 1, each], at)
            some = np.flatnonzero(at)
            before = at[some] - 1
            keys[before, some] = self._keys(ids[before, some], ids[before + 1, some], before)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word as 64-bit numbers; words are non-empty and no longer than the last of WIDTHS."""
        found: list[bytes] = [b""] * len(words)
        by_width: dict[int, list[int]] = {width: [] for width in WIDTHS}
        for i, word in enumerate(words):
            by_width[next(w for w in WIDTHS if len(word) <= w)].append(i)
        for width, members in by_width.items():
            if members:
                ids = self._merge([words[i] for i in members], width).T
                kept = ids >= 0
                joined = ids[kept].astype(np.int64).tobytes()
                ends = (np.cumsum(kept.sum(axis=1)) * 8).tolist()
                for i, low, high in zip(members, [0, *ends], ends):
                    found[i] = joined[low:high]
        return found
