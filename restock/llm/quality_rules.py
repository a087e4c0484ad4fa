"""Quality rules: how much a text resembles trusted text rather than the raw collection.

Words and word pairs are hashed into a fixed number of buckets. Two multinomials over
those buckets, one from trusted documents and one from all documents, give each bucket
a log-likelihood ratio; a document's score is the mean ratio of its n-grams, and one
fixed threshold decides about every document. Plain rules on length and repetition
come first and overrule the score.

Null texts count as empty; an empty text has no words and fails the rules. Repeated
rows are judged each for itself. Without trusted documents every ratio is 0 and only
the plain rules decide.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 17
#: Trusted documents the target distribution is learned from, the first in a fixed shuffled order.
MAX_TRUSTED = 20_000
#: Lowest mean log-likelihood ratio that is kept.
THRESHOLD = -0.25
#: N-grams with ratio 0 added to every document, so that a few odd words don't condemn a short text.
PRIOR_GRAMS = 20
WINDOW = 5
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
RULE_FIELDS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, score double"


def word_ids(text: str) -> tuple[np.ndarray, list[bytes]]:
    """The text's words as numbers into the list of its distinct words."""
    number: dict[bytes, int] = {}
    ids = [number.setdefault(word, len(number)) for word in text.encode().split()]
    return np.array(ids, np.int64), list(number)


def gram_buckets(ids: np.ndarray, vocabulary: list[bytes]) -> np.ndarray:
    """Bucket numbers of all words and adjacent word pairs."""
    codes = np.array([crc32(word) for word in vocabulary], np.uint64)[ids]
    pairs = codes[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[1:] + np.uint64(1)
    grams = np.concatenate([codes, pairs]) * np.uint64(0xD6E8FEB86659FD93)
    return (grams >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def repeated_words(ids: np.ndarray, distinct: int) -> int:
    """Words that lie in a window of five words which occurs at least twice."""
    if len(ids) <= WINDOW:
        return 0
    windows, size, base = ids, distinct, max(distinct, 1)
    for shift in range(1, WINDOW):
        if size * base >= 1 << 62:  # renumber, so that every window keeps a number of its own
            values, windows = np.unique(windows, return_inverse=True)
            size = len(values)
        windows = windows[: len(ids) - shift] * base + ids[shift:]
        size *= base
    _, inverse, counts = np.unique(windows, return_inverse=True, return_counts=True)
    begins = np.flatnonzero(counts[inverse] > 1)
    edges = np.zeros(len(ids) + 1, np.int64)
    np.add.at(edges, begins, 1)
    np.add.at(edges, begins + WINDOW, -1)
    return int((np.cumsum(edges[:-1]) > 0).sum())


def measure(text: str, ratios: np.ndarray) -> tuple[int, int, int, int, int, float]:
    """Rule figures and score of one text, in the order of ``RULE_FIELDS``."""
    ids, vocabulary = word_ids(text)
    lines = Counter(line for line in text.split("\n") if line.strip(BLANKS))
    score = 0.0
    if len(ids):
        grams = gram_buckets(ids, vocabulary)
        score = float(ratios[grams].sum(dtype=float) / (len(grams) + PRIOR_GRAMS))
    return (len(ids), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
            lines.total() - len(lines), repeated_words(ids, len(vocabulary)), score)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for batch in batches:
        for text, trusted in zip(batch.column("text").to_pylist(), batch.column("trusted").to_pylist()):
            ids, vocabulary = word_ids(text)
            if len(ids):
                found = np.bincount(gram_buckets(ids, vocabulary), minlength=counts.shape[1])
                counts[0] += found
                if trusted:
                    counts[1] += found
    used = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[0][used]), pa.array(counts[1][used])],
                                     ["bucket", "raw", "target"])


def trusted_sample(labels: DataFrame, size: int = MAX_TRUSTED) -> DataFrame:
    """Ids of good, non-toxic labelled documents, at most ``size`` in a fixed shuffled order."""
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select("doc_id")
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size).distinct()


def train(docs: DataFrame, labels: DataFrame, smoothing: float = 1.0) -> np.ndarray:
    """Log-likelihood ratio of every bucket: trusted documents against all documents."""
    trusted = trusted_sample(labels).withColumn("trusted", F.lit(True))
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(trusted), "doc_id", "left")
    counted = (rows.select("text", "trusted").mapInArrow(_count_batches, "bucket int, raw long, target long")
               .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas())
    counts = np.zeros((2, 1 << BUCKET_BITS))
    counts[:, counted["bucket"]] = counted[["raw", "target"]].to_numpy().T
    if not counts[1].any():
        return np.zeros(1 << BUCKET_BITS, np.float32)
    # The raw distribution is the prior of the target's, so a bucket unseen in the sample isn't condemned for it.
    raw = (counts[0] + smoothing) / (counts[0] + smoothing).sum()
    strength = smoothing * len(raw)
    target = (counts[1] + strength * raw) / (counts[1].sum() + strength)
    return np.log(target / raw).astype(np.float32)


def judge(text: Column, ratios: np.ndarray, session) -> Column:
    """Struct of the rule figures and the score for a text column."""
    shared = session.sparkContext.broadcast(ratios)

    @F.arrow_udf(f"struct<{RULE_FIELDS.replace(' ', ':').replace(',:', ',')}>")
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = list(zip(*(measure(t.as_py() or "", shared.value) for t in batch))) or [[]] * 6
            yield pa.StructArray.from_arrays(
                [pa.array(c, pa.int64()) for c in columns[:5]] + [pa.array(columns[5], pa.float64())],
                [field.split()[0] for field in RULE_FIELDS.split(", ")])

    return measured(text)


def quality_rules(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: rule figures, score, ``base_failed`` and the verdict ``kept``."""
    ratios = train(docs, labels)
    judged = docs.select("doc_id", judge(F.col("text"), ratios, docs.sparkSession).alias("m")).select("doc_id", "m.*")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= threshold))
