import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from restock.llm import license_scan, quality_rules, queries, secret_scan


def plain_rules(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_quality_rules_tell_labelled_documents_apart(spark, sf001_dir):
    labels = spark.read.parquet(f"{sf001_dir}/labels.parquet")
    docs = spark.read.parquet(f"{sf001_dir}/documents.parquet")
    learned = labels.where("doc_id % 3 <> 0")
    judged = quality_rules.quality_rules(docs, learned).join(labels.where("doc_id % 3 = 0"), "doc_id").toPandas()
    good, bad = judged[judged.quality == 1], judged[judged.quality == 0]
    assert good.kept.mean() > 0.95 and bad.kept.mean() < 0.3


def plain_phrases(text):
    words = re.findall(license_scan.WORD, "".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    places = [(i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(words))
              if words[i : i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in places]
    return (len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places})))


def plain_spans(text):
    found = []
    for order, (kind, pattern, group, least) in enumerate([
            ("assign", r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
            ("access", "AKIA[A-Z0-9]+", 0, 18), ("hex", "[0-9a-f]+", 0, 16)]):
        found += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return [s for _, _, s in sorted(found)]


def test_tokens_beside_and_across_announced_secrets(spark):
    span = "struct<start:bigint,end:bigint,kind:string,value:string>"
    rng, rows = random.Random(8), []
    for n in range(300):
        pick = lambda: [(a, a + rng.randint(1, 9), "x", "") for a in sorted(rng.sample(range(60), rng.randint(0, 5)))]
        rows.append((n, pick(), pick()))
    table = spark.createDataFrame(rows, f"n int, tokens array<{span}>, known array<{span}>")
    for r in table.withColumn("apart", secret_scan.fresh(F.col("tokens"), F.col("known"))).collect():
        assert sorted(r.apart) == sorted(t for t in r.tokens if not any(k.start < t.end and t.start < k.end for k in r.known))


def test_a_text_with_very_many_matches(spark):
    # Made up for the test: digests stand for secrets.
    digests = [sha256(str(n).encode()).hexdigest() for n in range(30_000)]
    docs = spark.createDataFrame([(1, "\n".join(digests))], "doc_id long, text string")
    known = docs.select(secret_scan.known_spans(F.col("text")).alias("known")).first().known
    assert [(k.start, k.end, k.value) for k in known] == [(65 * n, 65 * n + 64, d) for n, d in enumerate(digests)]
    found = secret_scan.find_secrets(docs, [0.0] * (len(secret_scan.ALPHABET) + 1) ** 2).first()
    assert found.spans == known


def test_markov_models_know_unseen_random_strings(spark, sf001_dir):
    docs = spark.read.parquet(f"{sf001_dir}/documents.parquet")
    ratios = secret_scan.train(secret_scan.labelled_samples(docs.where("doc_id % 2 = 0")))
    # Made up for the test: digests stand for secrets.
    rows = [(i, f"an the {sha256(str(i).encode()).hexdigest()[:15].upper()}F and theraneding2ofthere") for i in range(50)]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), ratios).collect()
    assert all([(s.kind, s.start, s.end) for s in r.spans] in ([("random", 7, 23)], []) for r in found)
    assert sum(bool(r.spans) for r in found) >= 45


def test_models_learn_from_every_secret(spark):
    # Made up for the test: digests stand for secrets.
    rows = [(" ".join(sha256(str(n).encode()).hexdigest() for n in range(k, k + 600)),) for k in range(0, 60_000, 600)]
    assert secret_scan.labelled_samples(spark.createDataFrame(rows, "text string")).where("is_random").count() == 60_000


def test_documents_with_one_id_have_labels_of_their_own(spark):
    notice = next(iter(license_scan.TEMPLATES))
    rows = [(1, notice), (1, "a story of the sea"), (None, notice), (None, None), (1, notice)]
    found = license_scan.license_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.labels != "") for r in found) == [(0, False), (0, True), (1, False), (1, True), (1, True)]
