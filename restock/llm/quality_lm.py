"""Quality classifier: perplexity under a language model of trusted text.

The model is an interpolated modified Kneser-Ney model of character four-grams, over all
characters of all scripts. Spark counts the n-grams of every trusted document, shards the
counts by n-gram, and joins them with the totals of their contexts to discounted shares. The
model stays a table that grows with the trusted text. Documents are dealt out into chunks;
each chunk's distinct n-grams are joined with the model, and what is found meets the chunk's
texts again to score them.

What counts as too perplexing depends on the language: the limit is a fence above the
upper quartile of the trusted documents with the same language label, equal texts counted
once. A fifth of the trusted texts is kept from the model for this, since texts that it has
learned surprise it less than others. Languages without trusted documents take the limit
over all trusted ones.

A null or empty text has no perplexity and is rejected. A null language is a language of
its own. Repeated rows count, and are judged, each for itself. Without trusted text all
texts are equally likely and are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.sources.storage import new_run_dir

ORDER = 4
BITS = 21  # of a character's number, its code point plus one; 0 stands for no character
SYMBOL = (1 << BITS) - 1
CHARACTERS = 0x110000
#: Characters of average text added to every document, so that chance doesn't condemn short ones.
PRIOR_SYMBOLS = 500
#: The limit lies so many quartile distances above the upper quartile.
FENCE = 4.0
#: One trusted text in so many is kept from the model.
HELD_OUT = 5
PIECE = 1 << 20
#: Bytes of text in a chunk, on average.
CHUNK = 1 << 24
GRAM = ["context", "symbol"]


def gram_codes(text: str) -> Iterator[np.ndarray]:
    """(context, symbol) of each character: the three before it, packed, and its own number.

    The text is taken to follow line breaks.
    """
    points = np.frombuffer(("\n" * (ORDER - 1) + text).encode("utf-32-le"), np.uint32)
    for start in range(0, len(points) - ORDER + 1, PIECE):
        symbols = points[start : start + PIECE + ORDER - 1].astype(np.int64) + 1
        codes = np.zeros(len(symbols) - ORDER + 1, [("context", np.int64), ("symbol", np.int32)])
        context = codes["context"]
        for n in range(ORDER - 1):
            context = (context << BITS) | symbols[n : n + len(codes)]
        codes["context"], codes["symbol"] = context, symbols[ORDER - 1 :]
        yield codes


def _counted(held: list[np.ndarray]) -> pa.Table:
    """The distinct n-grams with their number ``n``."""
    columns = {c: np.concatenate([h[c] for h in held]) for c in GRAM}
    return pa.table(columns).group_by(GRAM, use_threads=False).aggregate([([], "count_all")]).rename_columns([*GRAM, "n"])


def _pieces(texts: Iterator[pa.Scalar]) -> Iterator[list[np.ndarray]]:
    """The n-grams of the texts, some millions at a time."""
    held, size = [], 0
    for text in texts:
        for codes in gram_codes(text.as_py()):
            held.append(codes)
            size += len(codes)
            if size >= 4 * PIECE:
                yield held
                held, size = [], 0
    if held:
        yield held


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for held in _pieces(text for batch in batches for text in batch.column("text")):
        yield from _counted(held).select([*GRAM, "n"]).to_batches()


def _discounts(grams: DataFrame) -> list[float]:
    """Discounts for counts of one, two and more, from how many n-grams occur one to four times."""
    seen = {r.n: r["count"] for r in grams.where("n <= 4").groupBy("n").count().collect()}
    n1, n2, n3, n4 = (max(seen.get(i, 0), 1) for i in range(1, 5))
    y = n1 / (n1 + 2 * n2)
    raw = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return [float(np.clip(d, 0.1, i)) for i, d in enumerate(raw, 1)]


def train(trusted: DataFrame) -> DataFrame:
    """Learn from every non-null text of ``trusted``.

    The model has rows (context, symbol, share, rest) for n-grams of every length up to ORDER. The
    chance of a symbol is its n-gram's share, plus the context's rest times its chance after the
    context without the first character. Shares and rests are in rows of their own.
    """
    counts = (trusted.select("text").where("text is not null and text <> ''")
              .mapInArrow(_count_batches, "context long, symbol int, n long").groupBy(*GRAM).agg(F.sum("n").alias("n"))).checkpoint()
    parts, none = [], F.lit(None).cast("double")
    for order in range(ORDER, 0, -1):
        one, two, more = _discounts(counts)
        rows = counts.withColumn("cut", F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more))
        contexts = rows.groupBy("context").agg(F.sum("n").alias("total"), F.sum("cut").alias("freed"))
        parts.append(rows.join(contexts, "context").select(*GRAM, ((F.col("n") - F.col("cut")) / F.col("total")).alias("share"), none.alias("rest")))
        # A context is filed as the n-gram that it is.
        parts.append(contexts.select(F.shiftright("context", BITS).alias("context"), F.col("context").bitwiseAND(F.lit(SYMBOL)).cast("int").alias("symbol"),
                                     none.alias("share"), (F.col("freed") / F.col("total")).alias("rest")))
        if order > 1:
            # A shorter n-gram counts by how many different symbols come before it.
            shorter = F.col("context").bitwiseAND(F.lit((1 << BITS * (order - 2)) - 1).cast("long"))
            counts = counts.groupBy(shorter.alias("context"), "symbol").agg(F.count("*").alias("n")).checkpoint()
    return reduce(DataFrame.unionByName, parts).checkpoint()


def _shorter(context: np.ndarray) -> list[np.ndarray]:
    """The context's last 0, 1, ... characters, up to all of them."""
    return [context & ((1 << BITS * n) - 1) for n in range(ORDER)]


def _wanted(chunk: pa.Table) -> pa.Table:
    """The distinct n-grams of every length, and contexts, that the chunk's texts are scored by."""
    grams = [_counted(held) for held in _pieces(text for text in chunk.column("text"))]
    context, symbol = (np.concatenate([g.column(c).to_numpy() for g in grams]) for c in GRAM)
    held = []
    for part in _shorter(context):
        for pair in ((part, symbol), (part >> BITS, part & SYMBOL)):
            codes = np.zeros(len(part), [("context", np.int64), ("symbol", np.int32)])
            codes["context"], codes["symbol"] = pair
            held.append(codes)
    found = _counted(held)
    return pa.table({"chunk": pa.repeat(chunk.column("chunk")[0], len(found)), **{c: found.column(c) for c in GRAM}})


def _keys(context: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    """One 64-bit number for each n-gram; among a chunk's few million, two hardly ever share one."""
    return context.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + symbol.astype(np.uint64)


def _scored(chunk: pa.Table, model: pa.Table) -> pa.Table:
    def table(column: str) -> tuple[pd.Index, np.ndarray]:
        rows = model.filter(model.column(column).is_valid())
        return pd.Index(_keys(*(rows.column(c).to_numpy() for c in GRAM))), rows.column(column).to_numpy()

    def look_up(where: tuple[pd.Index, np.ndarray], keys: np.ndarray, default: float) -> np.ndarray:
        return np.append(where[1], default)[where[0].get_indexer(keys)]  # -1, not found, is the default's place

    shares, rests = table("share"), table("rest")

    def surprise(codes: np.ndarray) -> np.ndarray:
        chance = np.full(len(codes), 1 / CHARACTERS)
        for part in _shorter(codes["context"]):
            chance = chance * look_up(rests, _keys(part >> BITS, part & SYMBOL), 1.0) + look_up(shares, _keys(part, codes["symbol"]), 0.0)
        return -np.log(chance)

    totals: list[float] = []
    waiting: list[np.ndarray] = []
    owners: list[int] = []

    def settle() -> None:
        # Each distinct n-gram is looked up once for all texts that wait.
        codes = np.concatenate(waiting)
        places, distinct = pd.factorize(_keys(codes["context"], codes["symbol"]))
        first = np.empty(len(distinct), np.int64)
        first[places[::-1]] = np.arange(len(codes))[::-1]
        sums = np.add.reduceat(surprise(codes[first])[places], np.cumsum([0, *map(len, waiting[:-1])]))
        for owner, value in zip(owners, sums):
            totals[owner] += float(value)
        waiting.clear()
        owners.clear()

    size = 0
    for number, text in enumerate(chunk.column("text")):
        totals.append(0.0)
        for codes in gram_codes(text.as_py()):
            waiting.append(codes)
            owners.append(number)
            size += len(codes)
            if size >= PIECE:
                settle()
                size = 0
    if waiting:
        settle()
    return pa.table({"row_key": chunk.column("row_key"), "total": pa.array(totals, pa.float64())})


def total_surprise(docs: DataFrame, model: DataFrame) -> DataFrame:
    """(row_key, total): summed surprise of each text's characters in nats, for texts that aren't null or empty.

    Rows that share a key, which is made from their text, share one result.
    """
    texts = docs.select("row_key", "text").where("text is not null and text <> ''")
    chunks = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // CHUNK + 1
    dealt = texts.select(F.pmod("row_key", F.lit(chunks)).alias("chunk"), "row_key", "text").repartition("chunk")
    kind = "chunk long, context long, symbol int"
    found = dealt.groupBy("chunk").applyInArrow(_wanted, kind).join(model, GRAM)
    # Texts of which the model knows nothing are scored too.
    scored = dealt.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(_scored, "row_key long, total double")
    return scored.groupBy("row_key").agg(F.max("total").alias("total"))


def language_limits(scored: DataFrame) -> DataFrame:
    """Highest surprise that is kept, per language label; the row without a label is for all others.

    ``scored`` has the trusted documents' language label ``known``, ``digest`` of the text,
    ``surprise``, and whether the text is ``unseen`` by the model. Unseen texts set the upper
    quartile, if there are any; the quartile distance is the larger one of theirs and that of all, which are more.
    """
    # Rounded scores have few distinct values, so their counts are small and give exact quartiles.
    quartiles = lambda n: F.percentile("surprise", F.array(F.lit(0.25), F.lit(0.75)), F.col(n))
    found = [F.coalesce(quartiles("fresh"), quartiles("n")).alias("q"), quartiles("n").alias("all")]
    spread = F.greatest(F.col("q")[1] - F.col("q")[0], F.col("all")[1] - F.col("all")[0], F.lit(0.005))
    limit = (F.col("q")[1] + FENCE * spread).alias("limit")
    texts = scored.select("known", "digest", "surprise", "unseen").distinct()
    rows = texts.groupBy("known", "surprise").agg(F.count("*").alias("n"), F.count_if("unseen").alias("fresh")).checkpoint()
    rest = rows.agg(*found).select(F.lit(None).cast("string").alias("known"), limit)
    return rows.groupBy("known").agg(*found).select("known", limit).unionByName(rest)


def quality_classifier(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The documents with ``perplexity``, ``perplexity_limit`` and the verdict ``kept`` added.

    ``trusted`` holds those of ``docs``, by doc_id, that the model and the limits are learned
    from. Columns of ``docs`` with the names of the added ones are replaced.
    """
    judged = judge(docs, trusted, docs.columns)
    added = ["perplexity", "perplexity_limit", "kept"]
    return judged.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in added], *added)


def judge(docs: DataFrame, trusted: DataFrame, columns: list[str]) -> DataFrame:
    """(row, perplexity, perplexity_limit, kept): as ``quality_classifier``, with the named columns of each document in ``row``."""
    unseen = F.pmod(F.xxhash64("text"), F.lit(HELD_OUT)) == 0
    # What is needed of a text is taken here, so that it needn't travel unless it is among the columns.
    keyed = docs.select(F.struct(*columns).alias("row"), "doc_id", F.coalesce("lang", F.lit("")).alias("known"),
                        F.xxhash64("doc_id", "text").alias("row_key"), F.length("text").alias("size"), "text",
                        F.xxhash64(F.lit(1), "text").alias("digest"), unseen.alias("unseen"))
    totals = total_surprise(keyed, train(trusted.where(~unseen))).checkpoint()
    learned = (keyed.select("doc_id", "known", "row_key", "size", "digest", "unseen").join(trusted.select("doc_id"), "doc_id", "left_semi")
               .join(totals, "row_key").checkpoint())
    average = learned.agg(F.sum("total") / F.sum("size")).first()[0] or float(np.log(CHARACTERS))
    # Mean surprise per character in nats.
    mean = F.round((F.col("total") + PRIOR_SYMBOLS * average) / (F.col("size") + PRIOR_SYMBOLS), 3)
    path = new_run_dir(docs.sparkSession, "limits")
    language_limits(learned.withColumn("surprise", mean)).write.parquet(path)
    limits = docs.sparkSession.read.parquet(path)
    rest = limits.where("known is null").first()
    limit = F.coalesce("limit", F.lit(float("inf") if rest is None or rest.limit is None else rest.limit))
    scored = keyed.drop("text").join(totals, "row_key", "left").join(limits, "known", "left").withColumn("surprise", mean)
    return scored.select("row", F.exp("surprise").alias("perplexity"), F.exp(limit).alias("perplexity_limit"),
                         F.coalesce(F.col("surprise") <= limit, F.lit(False)).alias("kept"))


def trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents labelled good and not toxic."""
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")
    # Labels may grow with the documents, so both are dealt out by id, at every size.
    return docs.select("doc_id", "text").join(good.hint("merge"), "doc_id", "left_semi")
