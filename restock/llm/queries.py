"""The document operators applied to the tables of a data folder, as functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.llm import (
    byte_bpe,
    exact_dedup,
    filter_audit,
    language_id,
    license_scan,
    merkle,
    mixing,
    packing,
    quality_lm,
    quality_rules,
    secret_scan,
    simhash,
    url_rules,
)
from restock.sources.readers import table_path
from restock.sources.storage import ensure_checkpoint_dir, new_run_dir

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: The tokenizer that documents are packed with, and the token that ends each of them.
PACKING_FILE, END_TOKEN = "word_bpe_49k.json", 2
#: Sources by domain; all others belong to the library.
WEB_SOURCES = ("src0",)
#: Target weights by path in the tree of domain, language and source.
MIX_WEIGHTS = {"web": 0.25, "library": 0.75, "web/en": 2.0, "library/en": 2.0}
MIX_PART = 0.9
#: UTF-8 bytes for each token of the rank file, by language; most scripts lie near the value for others.
BYTES_PER_TOKEN = {"en": 2.58, "es": 2.55, "fr": 2.57, "de": 2.73}
OTHER_BYTES_PER_TOKEN = 3.0


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(table_path(data_dir, name))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule figures, trusted-text likelihood and verdict of every document."""
    return quality_rules.quality_rules(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out from training."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = language_id.train(docs.where(~held_out))
    found = language_id.predict(F.col("text"), model, spark)
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.license_scan(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of the training mix, with the epoch that takes each."""
    docs = _table(spark, data_dir, "documents")
    return mix_documents(docs).select("doc_id", "lang", "source", "epoch")


def mix_documents(docs: DataFrame) -> DataFrame:
    """Mix documents by domain, language and source to the target weights."""
    domain = F.when(F.col("source").isin(*WEB_SOURCES), "web").otherwise("library")
    levels = {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}
    scales = F.create_map(*[F.lit(x) for pair in BYTES_PER_TOKEN.items() for x in pair])
    scale = F.coalesce(F.try_element_at(scales, F.col("lang")), F.lit(OTHER_BYTES_PER_TOKEN))
    return mixing.mix(docs, levels, MIX_WEIGHTS, MIX_PART, tokens=F.ceil(F.octet_length("text") / scale))


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the announced ones, and all spans."""
    docs = _table(spark, data_dir, "documents")
    samples = secret_scan.labelled_samples(docs).checkpoint()
    held_out = F.crc32("token") % 5 == 0
    ratios = secret_scan.train(samples.where(~held_out))
    found = secret_scan.find_secrets(docs, ratios, secret_scan.fitted_threshold(samples.where(held_out), ratios))
    kinds = F.transform("known", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(kind).__eq__)).cast("long").alias(f"n_{kind}") for kind in secret_scan.KINDS]
    return found.select("doc_id", *counts, F.sha2(_span_list(F.col("known")), 256).alias("base_sha256"),
                        _span_list(F.col("spans")).alias("spans"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of every document, and which of them stays."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    return _token_digests(_table(spark, data_dir, "documents"), rank_file)


def tokenize_documents(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """The documents with ``token_ids``; the rank file defaults to the one in TOKENIZER_DIR."""
    spark = docs.sparkSession
    tokens = byte_bpe.read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return docs.withColumn("token_ids", byte_bpe.encode(F.col("text"), tokens, spark))


def _token_digests(docs: DataFrame, rank_file: str | None) -> DataFrame:
    spark = docs.sparkSession
    tokens = byte_bpe.read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    ids = docs.select("doc_id", byte_bpe.encode(F.col("text"), tokens, spark).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                      F.sha2(byte_bpe.decode(F.col("ids"), tokens, spark), 256).alias("decoded_sha256"))


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, its language's limit and the verdict."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    judged = quality_lm.judge(docs, quality_lm.trusted_documents(docs, labels), ["doc_id", "lang"])
    return judged.select("row.*", "perplexity", "perplexity_limit", "kept")


def page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    return url_rules.judge_urls(_table(spark, data_dir, "pages"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest digests and proof of every document, and whether a copy with lost line breaks is found out.

    Every second document, by a checksum of its id, is presented without its line breaks.
    """
    docs = _table(spark, data_dir, "documents")
    digest = lambda text: merkle.leaf_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)
    lost = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", digest(F.col("text")).alias("leaf"), digest(lost).alias("presented"))
    proofs = merkle.manifest(leaves, "source", "doc_id")
    siblings = F.array_join(F.transform("siblings", lambda s: merkle.as_text(F.concat(s["left"], s["right"]))), "")
    folded = proofs.withColumn("folded", merkle.fold(F.col("row.presented"), F.col("siblings")))
    return folded.select(
        "row.doc_id", *[merkle.as_text(F.col(c)).alias(n) for c, n in (("row.leaf", "leaf"), ("subroot", "subroot"), ("root", "root"))],
        F.sha2(siblings, 256).alias("proof_sha256"), merkle.as_text(F.col("folded")).alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters keep and remove per language, in every order."""
    labels = _table(spark, data_dir, "labels")
    masks = filter_audit.count_masks(table_path(data_dir, "documents"), labels, new_run_dir(spark, "filters"))
    return filter_audit.filter_orders(masks)


def document_packing(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], PACKING_FILE), encoding="utf-8") as text:
        pieces = packing.pack(_table(spark, data_dir, "documents"), text.read(), END_TOKEN)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
