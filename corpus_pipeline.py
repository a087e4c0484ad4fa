"""Prepare a document collection for training: filter, deduplicate, mix and tokenise.

Each stage is a function of (spark, docs, data_dir) and works on all that the stage before
it kept. ``run`` writes every stage's result to the session's shared folder and reads it
again, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.llm import exact_dedup, quality_lm, queries, simhash
from restock.sources.readers import table_path
from restock.sources.storage import ensure_checkpoint_dir, new_run_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose perplexity under trusted text is too high for their language."""
    ensure_checkpoint_dir(spark)
    trusted = quality_lm.trusted_documents(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return quality_lm.judge(docs, trusted, docs.columns).where("kept").select("row.*")


def number_rows(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(number, row) for each document, and (doc_id, text) with ids that no two rows share.

    These ids sort like doc_id, rows without one last. The rows are written and read again, so a
    task that runs twice can't number them differently.
    """
    path = new_run_dir(spark, "rows") + "/documents"
    docs.select(F.monotonically_increasing_id().alias("number"), F.struct(*docs.columns).alias("row")).write.parquet(path)
    rows = spark.read.parquet(path)
    doc_id = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), "row.doc_id", "number")
    return rows, rows.select(doc_id.alias("doc_id"), "row.text")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of equal texts."""
    rows, keyed = number_rows(spark, docs)
    dropped = exact_dedup.exact_duplicates(keyed).where("not kept").select("doc_id.number")
    return rows.join(dropped, "number", "left_anti").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate component."""
    rows, keyed = number_rows(spark, docs)
    dropped = simhash.near_duplicates(keyed).where("doc_id <> component_id").select("doc_id.number")
    return rows.join(dropped, "number", "left_anti").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's share of the mix; a document appears once for each epoch that takes it."""
    return queries.mix_documents(docs).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of every document."""
    return queries.tokenize_documents(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", drop_exact_duplicates),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
