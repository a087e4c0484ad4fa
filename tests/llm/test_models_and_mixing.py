import base64
import os
import random
from collections import Counter
from itertools import combinations

import pytest
import tiktoken
from pyspark.sql import functions as F

from restock.llm import byte_bpe, language_id, mixing, quality_lm, queries, url_rules


def test_languages_of_held_out_documents(spark, sf001_dir):
    found = queries.document_language(spark, sf001_dir).where("held_out")
    truth = spark.read.parquet(f"{sf001_dir}/documents.parquet").select("doc_id", "lang")
    rows = found.join(truth, "doc_id").where("length(lang_pred) = 2").collect()
    assert len(rows) > 100 and sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.98


def test_long_texts_have_the_grams_of_their_pieces(monkeypatch):
    text = "some text in pieces " * 20
    whole = Counter(b for buckets in language_id.gram_buckets(text) for b in buckets.tolist())
    codes = Counter(b for grams in quality_lm.gram_codes(text) for b in grams.tolist())
    monkeypatch.setattr(language_id, "PIECE", 7)
    monkeypatch.setattr(quality_lm, "PIECE", 7)
    assert whole == Counter(b for buckets in language_id.gram_buckets(text) for b in buckets.tolist())
    assert codes == Counter(b for grams in quality_lm.gram_codes(text) for b in grams.tolist())


def test_junk_in_other_scripts_is_told_apart(spark):
    # Made up for the test: Greek sentences of a few words, and the same letters in random order.
    rng = random.Random(6)
    words = "η πόλη έχει μεγάλη ιστορία και πολλά παλιά σπίτια κοντά στη θάλασσα".split()
    texts = [" ".join(rng.choices(words, k=300)) for _ in range(200)]
    junk = ["".join(rng.sample(t, len(t))) for t in texts[:20]]
    docs = spark.createDataFrame([(i, t, "el") for i, t in enumerate(texts + junk)], "doc_id long, text string, lang string")
    judged = quality_lm.quality_classifier(docs, docs.where("doc_id < 160"))
    kept = {r.doc_id for r in judged.where("kept").collect()}
    assert len(kept) > 190 and kept <= set(range(200))


def test_quality_classifier_tells_unseen_documents_apart(spark, sf001_dir):
    docs, labels = (spark.read.parquet(f"{sf001_dir}/{t}.parquet") for t in ("documents", "labels"))
    trusted = quality_lm.trusted_documents(docs, labels.where("doc_id % 3 <> 0"))
    judged = quality_lm.quality_classifier(docs, trusted).join(labels.where("doc_id % 3 = 0"), "doc_id").toPandas()
    assert judged[judged.quality == 1].kept.mean() > 0.97 and judged[judged.quality == 0].kept.mean() < 0.5


def test_neither_junk_nor_copies_move_the_limit(spark, sf001_dir):
    docs, labels = (spark.read.parquet(f"{sf001_dir}/{t}.parquet") for t in ("documents", "labels"))
    good = quality_lm.trusted_documents(docs, labels).join(docs.select("doc_id", "lang"), "doc_id").where("lang = 'en'")
    texts = [r.text for r in good.select("text").distinct().orderBy("text").limit(60).collect()]
    # Made up for the test: half of the rows are random letters, and one good text fills most of the others.
    rng = random.Random(4)
    junk = ["".join(rng.choices("bcdfghjklmnpqrstvwxz  ", k=3000)) for _ in range(200)]
    rows = [(i, t, "en") for i, t in enumerate(texts + texts[:1] * 140 + junk)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in quality_lm.quality_classifier(docs, docs.where("doc_id < 200")).where("kept").collect()}
    assert kept == set(range(200))


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE))


def test_encoder_forgets_without_changing_results(monkeypatch, vocabulary):
    texts = ["strange wordings " * 9, "", "zzyzx qwerty uiop " * 5, " \n\n  strange"]
    whole = byte_bpe.Encoder(vocabulary).encode_batch(texts)
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 2)
    monkeypatch.setattr(byte_bpe, "BLOCK", 64)
    assert [x.tolist() for x in byte_bpe.Encoder(vocabulary).encode_batch(texts)] == [x.tolist() for x in whole]


def test_rank_files_must_have_no_gap(tmp_path):
    (tmp_path / "ranks").write_bytes(b"\n".join(base64.b64encode(bytes([b])) + b" %d" % (b + (b > 9)) for b in range(256)))
    with pytest.raises(ValueError):
        byte_bpe.read_ranks(str(tmp_path / "ranks"))


def test_shortages_go_to_siblings_before_other_branches(spark):
    leaves = [("a", "x", 10), ("a", "y", 100), ("b", "x", 15), ("b", "y", 5), ("c", "x", 1000), ("d", "x", 50)]
    supply = spark.createDataFrame(leaves, "top string, low string, tokens long")
    rows = mixing.budget_shares(supply, ["top", "low"], {"c": 2.0, "d": 0.0}, 200.0, 1).collect()
    # a, b and c would get 50, 50 and 100. b has 20 only; a and c share the other 30. Within a, y makes up for x.
    assert {(r.top, r.low): round(r.share, 6) for r in rows} == {
        ("a", "x"): 10, ("a", "y"): 50, ("b", "x"): 15, ("b", "y"): 5, ("c", "x"): 120, ("d", "x"): 0}


def test_mix_takes_the_longest_prefix_of_each_leaf(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLICE", 7)
    docs = spark.range(600).selectExpr("id as doc_id", "repeat('w ', cast(id % 9 as int)) as text",
                                       "if(id % 3 = 0, 'big', 'small') as source", "'x' as epoch")
    weights = {"big": 3.0, "small": 1.0}
    rows = mixing.mix(docs, {"source": F.col("source")}, weights, 0.8, 2).collect()
    words = lambda s: sum(r.doc_id % 9 for r in rows if r.source == s)
    total = sum(i % 9 for i in range(600)) * 0.8
    big = sum(i % 9 for i in range(0, 600, 3)) * 2  # less than three quarters, so all of it twice
    assert words("big") == big and total - big - 9 < words("small") <= total - big
    assert Counter(r.epoch for r in rows if r.source == "big") == {1: 200, 2: 200}


def test_texts_without_blanks_count_in_full(spark):
    rows = [(i, "文字" * 50 if i % 2 else "some words " * 27 + "you", "zh" if i % 2 else "en") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    taken = Counter(r.lang for r in mixing.mix(docs, {"lang": F.col("lang")}, {}, 0.5).collect())
    assert taken == {"zh": 100, "en": 100}


URLS = {
    None: ("", "", None), "no scheme": ("", "", None), "": ("", "", None), "HTTP://ORG": ("org", "", None),
    "http://a.Example.ORG/es/1?x=://b/": ("a.example.org", "/es/1", "example.org/es/"),
    "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1"),
    "http://myexample.org/es/": ("myexample.org", "/es/", "org/"), "x://h\n.com/de/#a": ("h\n.com", "/de/", "com/de/"),
    "http://site.net?q": ("site.net", "", None), "http://example.com/fr": ("example.com", "/fr", None),
}


def test_url_rules(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string")
    found = {r.page_id: r for r in url_rules.judge_urls(pages).collect()}
    for i, expected in enumerate(URLS.values()):
        assert (found[i].host, found[i].path, found[i].rule) == expected
    assert found[4].verdict == found[5].verdict == found[7].verdict == "block" and found[6].verdict == "allow"
    assert url_rules.judge_urls(pages.where("false")).count() == 0


def test_mined_rules_decide_other_urls(spark):
    urls = [f"http://{h}.{tld}/{lang}/{i}" for i, (h, tld, lang) in enumerate(
        [("a", "com", "de"), ("b", "com", "fr"), ("c", "com", "fr"), ("d", "com", "de")] * 20 + [("e", "net", "de"), ("e", "net", "fr")])]
    found = {r.page_id: r for r in url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert [found[i].rule for i in (80, 81)] == [None, None] and [found[i].verdict for i in (80, 81)] == ["block", "allow"]


def test_tokens_that_occur_together_count_as_one(spark):
    # Every query has the same 30 fields, so there are a billion combinations that all say the same.
    fields = "&".join(f"f{i}=1" for i in range(30))
    urls = [f"http://{h}.com/{lang}/?{fields if lang == 'de' else ''}" for h, lang in [("a", "de"), ("b", "fr")] * 200]
    urls += ["http://c.net/?f7=2", "http://c.net/?g=2"]
    found = {r.page_id: r.verdict for r in url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert (found[400], found[401]) == ("block", "allow")


def test_mined_rules_equal_a_search_of_all_combinations(spark):
    rng = random.Random(2)
    rows = [(sorted(rng.sample("abcde", rng.randint(1, 4))), rng.choice(["allow", "block", "block"])) for _ in range(60)]
    found = url_rules.mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"), 0.05, 0.7).collect()
    sure = {}
    for size in range(1, 5):
        for part in combinations("abcde", size):
            verdicts = [v for tokens, v in rows if set(part) <= set(tokens)]
            for verdict in ("allow", "block"):
                n = verdicts.count(verdict)
                if n >= 0.05 * len(rows) and n / len(verdicts) >= 0.7:
                    sure[part, verdict] = n / len(verdicts)
    needed = {(p, v) for (p, v), c in sure.items() if not any(set(q) < set(p) and w == v and d >= c for (q, w), d in sure.items())}
    assert {(tuple(r.tokens), r.verdict) for r in found} == needed and len(needed) > 2


def test_rules_may_need_four_tokens(spark):
    parts = ["a", "b", "c", "d"]
    rows = [(parts, "block")] * 20 + [([p for p in parts if p != left], "allow") for left in parts] * 20
    found = url_rules.mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string")).collect()
    assert [r.tokens for r in found if r.verdict == "block"] == [parts]
