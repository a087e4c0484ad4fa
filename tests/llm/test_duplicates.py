import random
from hashlib import sha256

import pytest
import xxhash

import corpus_pipeline
from restock.llm import exact_dedup, simhash
from restock.llm.components import connected_components

BLANKS = str.maketrans("", "", " \t\n\v\f\r")


def smallest_reachable(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {n: root(n) for n in nodes}


def test_chunk_hashes_combine(monkeypatch):
    data = random.Random(1).randbytes(200_000)
    for cut in (0, 1, 65_536, 150_000):
        left, right = exact_dedup.fingerprint(data[:cut]), exact_dedup.fingerprint(data[cut:])
        halves = [(h >> 31, h & (1 << 31) - 1) for h in (left, right)]
        joined = exact_dedup.combine(*halves, len(data) - cut)
        assert joined[0] << 31 | joined[1] == exact_dedup.fingerprint(data)


def test_equal_fingerprints_of_different_texts_are_told_apart(spark):
    rows = [(1, "abc", 3, 9), (2, "abd", 3, 9), (3, "xyz", 3, 8), (4, "xyz", 3, 8)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    printed = spark.createDataFrame([(r[0], r[2], r[3]) for r in rows], "doc_id long, n_bytes long, print long")
    assert [r.print for r in exact_dedup.colliding_prints(docs, printed).collect()] == [9]


def plain_fingerprint(text):
    words = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in (text or "").translate(
        str.maketrans("\t\n\v\f\r", "     ")).split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_links_find_every_pair_within_four_bits_once(spark):
    rng, prints = random.Random(2), set()
    for _ in range(150):
        base = rng.getrandbits(64)
        prints |= {base} | {base ^ sum(1 << b for b in rng.sample(range(64), k)) for k in range(1, 7)}
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    found = simhash.links(spark.createDataFrame(signed, "print long")).collect()
    expected = {(a, b) for (a,) in signed for (b,) in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4}
    assert len(found) == len(expected) and {(r.a, r.b) for r in found} == expected


def test_components_of_chains_stars_and_odd_links(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(100, 160)] + [(0, i) for i in range(1, 40)] + [(500, 500), (7, 3), (3, 7)]
    links += [(rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(160)]
    rng.shuffle(links)
    found = connected_components(spark.createDataFrame(links + [(None, 1)], "a long, b long")).collect()
    links = [(a, b) for a, b in links if a != b]
    nodes = {n for link in links for n in link}
    assert len(found) == len(nodes) and {r.node: r.component for r in found} == smallest_reachable(nodes, links)


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_duplicates, corpus_pipeline.drop_near_duplicates])
def test_one_row_of_each_group_stays(spark, stage):
    copied, unique, other = "the same words in every copy", "words that only one row has", "a text without any id at all"
    rows = [(1, copied), (1, copied), (2, copied), (2, unique), (None, copied), (None, other), (None, other)]
    kept = stage(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == [(1, copied), (2, unique), (None, other)]
