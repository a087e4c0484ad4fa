"""Audit of document filters: what each removes in every possible order.

Documents are read as a stream of files, some files to a micro-batch. Each gets a mask of the
filters that it fails. One filter looks at other documents: it fails copies of a text whose id
isn't the smallest. So the stream keeps, for each text, the smallest id seen and what it counted
for. When a smaller id arrives, the earlier document's mask is taken back from its part's counters
and counted again as that of a copy. Counters are summed per mask at the end, and since there are
few masks, the results of all orders of the filters follow from them.

The state of some thousand texts shares a key, so that Python is called once for all of them. A
stream goes on from its folder when more files have come. For a very large corpus, set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB store, which keeps state on disk.

Null texts count as empty and equal. A document without an id is no copy, and no other is a copy
of it. Rows that share the smallest id and the text are all first. A null part counts as empty
text. Labels may repeat an id; a document is good or toxic if any of its labels says so. Other
columns are ignored. Without documents there are no parts and no rows.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from restock.sources.storage import exists

BLANKS = r"[\x20\x09-\x0D]+"
#: The filters by letter; the last fails copies and is judged across documents.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
MARKUP = r"[#$%&*|]"
#: Files read at once for each core.
FILES_PER_CORE = 4
#: Texts that share a key of the state, on average.
TEXTS_PER_KEY = 4096
WHAT = ["mask", "part", "good", "toxic"]
SEEN = ["text_key", "doc_id", *WHAT]
COUNTER = "mask int, part string, good boolean, toxic boolean, n long"


def text_mask(text: Column) -> Column:
    """Bits of the filters that the text fails by itself: few words, repeated words, capitals, markup."""
    words = F.array_remove(F.split(text, BLANKS), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]", ""))
    fails = [F.size(words) < MIN_WORDS, 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
             100 * capitals > MAX_CAPITALS_PERCENT * F.length(text), text.rlike(MARKUP)]
    return sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(fails)), F.lit(0))


def _gathered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows counted by what they share, so that a text with many copies sends few rows to its state.

    Of each text, only the smallest id is left to compare. ``settled`` rows need no comparison;
    all of a batch take the key of one of them, which spreads them.
    """
    for rows in batches:
        low = rows.doc_id.where(~rows.settled).groupby(rows.text_key).transform("min")
        late = ~rows.settled & (rows.doc_id > low)
        rows.loc[late, "mask"] |= COPY
        rows["settled"] |= late
        rows.loc[rows.settled, ["key", "doc_id"]] = rows.key.min(), 0
        rows.loc[rows.settled, "text_key"] = b""
        yield rows.groupby(["key", "settled", *SEEN], as_index=False, sort=False).n.sum()


def _settle(_key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of the counters that new rows of some texts cause.

    The state holds the rows of each text's smallest id.
    """
    first = pickle.loads(state.get[0]) if state.exists else None
    for rows in frames:
        settled, fresh = rows[rows.settled], rows[~rows.settled]
        changes = [settled]
        if len(fresh):
            seen = pd.concat([fresh.assign(old=False), first.assign(old=True)] if first is not None else [fresh.assign(old=False)])
            least = seen.doc_id == seen.groupby("text_key").doc_id.transform("min")
            first = seen[least].groupby(SEEN, as_index=False, sort=False).n.sum()
            late, retracted = seen[~least], seen[~least & seen.old]
            changes += [seen[least & ~seen.old], late.assign(mask=late["mask"] | COPY), retracted.assign(n=-retracted.n)]
        yield pd.concat(changes).groupby(WHAT, as_index=False, sort=False).n.sum()
    state.update((pickle.dumps(first),))


def count_masks(docs_path: str, labels: DataFrame, out_dir: str, part: str = "lang", texts_per_key: int = TEXTS_PER_KEY,
                files_per_batch: int | None = None) -> DataFrame:
    """(part, mask, n, good, toxic): documents, also good and toxic ones, by the filters that they fail.

    Processes the files of ``docs_path`` that the stream in ``out_dir`` hasn't seen yet.
    """
    spark = labels.sparkSession
    docs = spark.read.parquet(docs_path)
    files = files_per_batch or FILES_PER_CORE * spark.sparkContext.defaultParallelism
    flags = labels.groupBy("doc_id").agg(F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    # The number of keys belongs to the stream's state, so the first run sets it.
    keys_path, counters_path = f"{out_dir}/keys", f"{out_dir}/counters"
    if not exists(spark, f"{keys_path}/_SUCCESS"):
        docs.agg((F.floor(F.count("*") / texts_per_key) + 1).alias("keys")).write.mode("overwrite").parquet(keys_path)
    keys = spark.read.parquet(keys_path).first().keys
    text, no = F.coalesce("text", F.lit("")), F.lit(False)
    # A stream takes a single file, too, if a pattern names it.
    folder, _, name = docs_path.rstrip("/").rpartition("/")
    masked = (spark.readStream.schema(docs.schema).option("maxFilesPerTrigger", files).parquet(f"{folder}/{{{name}}}")
              .select("doc_id", F.coalesce(part, F.lit("")).alias("part"), text_mask(text).alias("mask"), F.unhex(F.sha2(text, 256)).alias("text_key")))
    rows = masked.join(flags, "doc_id", "left").select(
        F.pmod(F.xxhash64("text_key"), F.lit(keys)).alias("key"), F.col("doc_id").isNull().alias("settled"), "text_key",
        F.coalesce("doc_id", F.lit(0)).alias("doc_id"), "mask", "part", F.coalesce("good", no).alias("good"),
        F.coalesce("toxic", no).alias("toxic"), F.lit(1).cast("long").alias("n"))
    changes = rows.mapInPandas(_gathered, rows.schema).groupBy("key").applyInPandasWithState(
        _settle, COUNTER, "first binary", "append", GroupStateTimeout.NoTimeout)

    def add(batch: DataFrame, number: int) -> None:
        # A batch that runs again after a failure replaces its own counters.
        batch.groupBy(*WHAT).agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{counters_path}/batch={number}")

    (changes.writeStream.foreachBatch(add).option("checkpointLocation", f"{out_dir}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    counters = spark.read.schema(COUNTER).parquet(counters_path) if exists(spark, counters_path) else spark.createDataFrame([], COUNTER)
    some = lambda flag: F.coalesce(F.sum(F.when(F.col(flag), F.col("n"))), F.lit(0)).alias(flag)
    return counters.groupBy("part", "mask").agg(F.sum("n").alias("n"), some("good"), some("toxic"))


def filter_orders(masks: DataFrame) -> DataFrame:
    """What each filter keeps and removes at each step of every order, from the result of ``count_masks``."""
    plan = []
    for order in permutations(FILTERS):
        before = 0
        for step, letter in enumerate(order, 1):
            bit = 1 << FILTERS.index(letter)
            plan += [(mask, "".join(order), step, letter, not mask & (before | bit), bool(mask & bit and not mask & before),
                      bool(mask & bit and mask & before), mask == bit) for mask in range(1 << len(FILTERS))]
            before |= bit
    roles = "mask int, filter_order string, step int, letter string, is_kept boolean, is_removed boolean, is_redundant boolean, is_unique boolean"
    # Every part has a mask, and each mask meets every step, so steps that remove nothing have their row too.
    steps = masks.join(F.broadcast(masks.sparkSession.createDataFrame(plan, roles)), "mask")
    total = lambda role, count, name: F.sum(F.when(F.col(role), F.col(count)).otherwise(0)).alias(name)
    return steps.groupBy("part", "filter_order", "step", "letter").agg(
        total("is_kept", "n", "kept"), total("is_removed", "n", "removed"), total("is_redundant", "n", "redundant"),
        total("is_unique", "n", "unique_fails"), total("is_removed", "good", "good_lost"), total("is_removed", "toxic", "toxic_lost"),
    ).withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "letter"))).drop("letter")
