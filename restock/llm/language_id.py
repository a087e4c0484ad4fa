"""Language identification with multinomial naive Bayes over hashed character n-grams.

Training adds up n-gram counts per language inside each task and then across tasks;
the result is a matrix of log probabilities with one column per language and a fixed
number of rows, small enough to send to every executor. Scoring looks up the rows of a
text's n-grams and adds them.

Null texts and texts without a letter get the language ``und`` with score 0; so does
every text when there is nothing to learn from. Equal scores go to the language that
sorts first. Repeated rows count, and are scored, each for itself. Other columns are
ignored in training and kept unchanged in scoring.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKET_BITS = 16
ORDERS = 3
#: Log probabilities in a model, 64 MB of them. With more than 256 languages, n-grams share buckets.
MATRIX_BITS = 24
#: Characters hashed at once, so that memory doesn't grow with a text's length.
PIECE = 1 << 20


class LanguageModel(NamedTuple):
    languages: list[str]
    priors: np.ndarray
    log_probs: np.ndarray
    shift: int  # bits that bucket numbers lose


def gram_buckets(text: str) -> Iterator[np.ndarray]:
    """Bucket numbers of all 1- to 3-character n-grams of the lower-cased text."""
    points = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    for start in range(0, len(points), PIECE):
        piece = points[start : start + PIECE + ORDERS - 1]
        codes = np.full(len(piece), 7, np.uint32)
        for n in range(1, ORDERS + 1):
            if len(piece) < n:
                break
            codes = codes[: len(piece) - n + 1] * np.uint32(0x01000193) + piece[n - 1 :]
            # The overlap with the next piece only completes grams that begin in this one.
            yield (codes[:PIECE] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    documents: dict[str, int] = {}

    def totals() -> Iterator[pa.RecordBatch]:
        for lang, row in counts.items():
            used = np.flatnonzero(row)
            buckets = np.append(used, -1)  # bucket -1 counts documents
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(buckets)), pa.array(buckets, pa.int32()),
                 pa.array(np.append(row[used], documents[lang]), pa.int64())], ["lang", "bucket", "n"])
        counts.clear()
        documents.clear()

    for batch in batches:
        for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
            if lang not in counts:
                if len(counts) >= 32:
                    yield from totals()
                counts[lang], documents[lang] = np.zeros(1 << BUCKET_BITS, np.int64), 0
            documents[lang] += 1
            for buckets in gram_buckets(text):
                counts[lang] += np.bincount(buckets, minlength=1 << BUCKET_BITS)
    yield from totals()


def train(docs: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Learn from every row of ``docs`` (text, lang) that has both."""
    rows = docs.select("text", "lang").where("text is not null and lang is not null")
    counted = (rows.mapInArrow(_count_batches, "lang string, bucket int, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))).checkpoint()
    languages = [r.lang for r in counted.select("lang").distinct().orderBy("lang").collect()]
    shift = max(0, BUCKET_BITS + (len(languages) - 1).bit_length() - MATRIX_BITS) if languages else 0
    # The number of documents, in bucket -1, keeps its place when bits are dropped.
    table = counted.groupBy("lang", F.shiftright("bucket", shift).alias("bucket")).agg(F.sum("n").alias("n")).toPandas()
    column = {lang: i for i, lang in enumerate(languages)}
    matrix = np.full((1 << BUCKET_BITS - shift, len(languages)), smoothing)
    documents = np.ones(len(languages))
    where = table["lang"].map(column).to_numpy(int)
    whole = (table["bucket"] == -1).to_numpy()
    np.add.at(matrix, (table["bucket"].to_numpy()[~whole], where[~whole]), table["n"].to_numpy()[~whole])
    documents[where[whole]] = table["n"].to_numpy()[whole]
    return LanguageModel(languages, np.log(documents / documents.sum()),
                         np.log(matrix / matrix.sum(axis=0)).astype(np.float32), shift)


def classify(text: str, model: LanguageModel) -> tuple[str, float]:
    """The most probable language of a text and its posterior probability."""
    total = model.priors.astype(float).copy()
    for buckets in gram_buckets(text):
        buckets = buckets >> np.uint32(model.shift)
        if len(buckets) < len(model.log_probs):
            total += np.take(model.log_probs, buckets, axis=0).sum(axis=0, dtype=float)
        else:
            # A long text has most n-grams often, so each is weighed by its count.
            total += np.bincount(buckets, minlength=len(model.log_probs)) @ model.log_probs
    best = int(np.argmax(total))
    return model.languages[best], float(1 / np.exp(total - total[best]).sum())


def predict(text: Column, model: LanguageModel, session) -> Column:
    """Struct of the predicted language and its score for a text column."""
    shared = session.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [classify(t.as_py(), shared.value) if t.is_valid else (None, None) for t in batch]
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["lang_pred", "score"])

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not model.languages:
        return nothing
    readable = F.when(text.rlike(r"\p{L}"), text)
    return F.when(readable.isNotNull(), scored(readable)).otherwise(nothing)
