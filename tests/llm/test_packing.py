import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from restock.llm import packing, queries


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], queries.PACKING_FILE), encoding="utf-8") as text:
        return text.read()


def check(pieces, docs, tokenizer, length):
    """Every token lies in one piece, sequences have no gaps inside, and padding is small."""
    plain = Tokenizer.from_str(tokenizer)
    plain.encode_special_tokens = True
    wanted = sorted((str(r.doc_id), plain.encode(r.text or "", add_special_tokens=False).ids + [2]) for r in docs)
    found, sequences = {}, {}
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert p.length == len(ids) > 0
        found.setdefault(str(p.doc_id), []).append((p.start, p.doc_tokens, ids))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    if len({d for d, _ in wanted}) == len(wanted):
        joined = sorted((d, [i for _, _, ids in sorted(parts) for i in ids]) for d, parts in found.items())
        assert joined == wanted and all(start + len(ids) <= n for parts in found.values() for start, n, ids in parts)
    total = padding = 0
    for parts in sequences.values():
        end = 0
        for offset, n in sorted(parts):
            assert offset == end
            end += n
        assert end <= length
        total += end
        padding += 0 if end & (end - 1) == 0 else length - end
    assert total == sum(len(ids) for _, ids in wanted) and padding <= total * packing.LEAST_GAP / length


def test_every_token_is_packed_once(spark, sf001_dir, tokenizer):
    docs = spark.read.parquet(f"{sf001_dir}/documents.parquet")
    check(packing.pack(docs, tokenizer, 2).collect(), docs.collect(), tokenizer, packing.LENGTH)


def test_leftovers_of_many_partitions_are_merged(spark, monkeypatch, sf001_dir, tokenizer):
    monkeypatch.setattr(packing, "MERGED", 3)
    docs = spark.read.parquet(f"{sf001_dir}/documents.parquet").where("doc_id < 300").repartition(11)
    pieces = packing.pack(docs, tokenizer, 2).collect()
    check(pieces, docs.collect(), tokenizer, packing.LENGTH)
    assert len({p.sequence_id >> packing.ROUND_SHIFT for p in pieces}) > 2


def test_windows_are_bounded_and_filled():
    rng, windows, sizes = random.Random(5), packing.Windows(100, 4), []
    for n in range(2000):
        sizes += [sum(len(p.ids) // 4 for p in w) for w in windows.add(packing.Piece(n, 0, bytes(4 * rng.randint(1, 250)), 0))]
        assert len(windows.gaps) <= 4 and windows.gaps == sorted(windows.gaps)
    assert set(sizes) <= set(range(100 - packing.LEAST_GAP + 1, 101))
    last = [sum(len(p.ids) // 4 for p in w) for w in windows.close()]
    assert all(n == 100 or n & (n - 1) == 0 for n in last)


def test_words_are_encoded_as_in_their_text(tokenizer):
    encoder, rng = packing.WordEncoder(tokenizer), random.Random(3)
    # Made up for the test: letters, marks, blanks and punctuation in random order.
    signs = [*"abcABC'’sStT.,;:!?)$%*# \n\t\r\x0b\x1c\x85\xa0̸́̇İΣςéÉ1²½日本<|>-_\"", "é", "<|endoftext|>", "'S", "'ll"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 30))) for _ in range(5000)]
    ids, ends = encoder.encode_batch(texts)
    for text, low, high in zip(texts, ends, ends[1:]):
        assert encoder.tokenizer.encode(text, add_special_tokens=False).ids == ids[low:high].tolist()


def test_short_words_are_merged_like_the_tokenizer_does(tokenizer):
    encoder, rng = packing.WordEncoder(tokenizer), random.Random(4)
    letters = [chr(c) for c in range(0x180) if chr(c).isalpha()]
    words = letters + ["".join(rng.choices(rng.choice([letters, "aeinorst", "ab"]), k=rng.randint(1, 20))) for _ in range(20_000)]
    short = [w for w in words if packing._is_short_word(w)]
    assert len(short) > 10_000
    merged = encoder.merges.encode([w.lower().encode() for w in short])
    wanted = encoder.tokenizer.encode_batch(short, add_special_tokens=False)
    assert [np.frombuffer(ids, np.int64).tolist() for ids in merged] == [e.ids for e in wanted]
