import os

import corpus_pipeline
from pyspark.sql import functions as F

from restock.llm import byte_bpe, language_id, quality_lm, queries

#: Columns that the stages might use themselves.
CLASHES = ["key", "slice", "whole", "rest", "epochs", "total", "row_key", "size", "digest", "kept", "limit", "row", "number", "tokens"]


def write_tables(docs, labels, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_pipeline_keeps_columns_and_one_row_of_each_text(spark, sf001_dir, tmp_path):
    docs, labels = (spark.read.parquet(f"{sf001_dir}/{t}.parquet") for t in ("documents", "labels"))
    good = docs.join(labels.where("quality = 1 and toxic = 0"), "doc_id", "left_semi").limit(150)
    # Every text twice under its id, and once more without an id.
    rows = good.unionByName(good).unionByName(good.withColumn("doc_id", F.lit(None).cast("long")))
    rows = rows.withColumns({c: F.concat(F.lit(f"{c} of "), F.coalesce("doc_id", F.lit(0))) for c in CLASHES})
    out = corpus_pipeline.run(spark, write_tables(rows, labels, tmp_path))
    assert out.columns == [*rows.columns, "token_ids"]
    found = out.collect()
    assert all(r[c] == f"{c} of {r.doc_id or 0}" for r in found for c in CLASHES)
    texts = [r.text for r in found]
    assert len(set(texts)) > 50 and max(map(texts.count, texts)) <= 2  # the mix may take a text in two epochs
    with_tokens = spark.createDataFrame([(r.text, r.token_ids) for r in found[:20]], "text string, ids array<int>")
    vocabulary = byte_bpe.read_ranks(f"{os.environ['TOKENIZER_DIR']}/{queries.RANK_FILE}")
    decoded = with_tokens.select("text", byte_bpe.decode(F.col("ids"), vocabulary, spark).alias("back")).collect()
    assert all(bytes(r.back).decode() == r.text for r in decoded)


def test_hundreds_of_languages(spark):
    # Made up for the test: each language has a word of its own.
    words = [chr(97 + i // 26) * 2 + chr(97 + i % 26) * 2 for i in range(300)]
    rows = [(i, f"{w} " * 40, w) for i, w in enumerate(words)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs)
    assert len(model.languages) == 300 and model.log_probs.size <= 1 << language_id.MATRIX_BITS
    found = docs.select("lang", language_id.predict(F.col("text"), model, spark).alias("f")).collect()
    assert sum(r.lang == r.f.lang_pred for r in found) > 0.95 * len(found)
    long = language_id.classify(f"{words[7]} " * 50_000, model)
    assert long[0] == words[7]
    judged = quality_lm.quality_classifier(docs, docs)
    assert judged.select("lang", "perplexity_limit").distinct().count() == 300 and judged.where("kept").count() == len(rows)
