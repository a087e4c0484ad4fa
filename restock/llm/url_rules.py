"""URL filters: fixed rules first, then rules mined from the URLs that those decide.

A URL is a set of tokens: host labels, path parts and the names of its query's fields. Tokens
that always occur together count as one. FP-growth finds token combinations that go with one
verdict; those with enough support and confidence that no shorter rule already covers become
rules. Each is filed under its rarest token, so a URL is compared only with rules it shares
that token with, and the most confident rule that it matches in full decides.

A null URL, or one without ``://``, has an empty host and path. URLs that no rule matches get
the default verdict, as do all when nothing can be learned. Repeated rows are judged each
for itself. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.sources.storage import ensure_checkpoint_dir, new_run_dir

#: Host and path of a rule, with its verdict. A rule holds for the host and all its subdomains.
RULES = {("org", "/"): "allow", ("example.org", "/es/"): "block", ("example.org", "/en/1"): "block",
         ("com", "/fr/"): "allow", ("com", "/de/"): "block"}
DEFAULT = "allow"
MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def fixed_rule(rules: dict[tuple[str, str], str]) -> Column:
    """Struct of the longest fitting rule and its verdict, from the columns ``host`` and ``path``."""
    longest = sorted(rules.items(), key=lambda r: (-len("".join(r[0])), r[0]))
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for (domain, start), verdict in reversed(longest):
        fits = F.concat(F.lit("."), "host").endswith("." + domain) & F.col("path").startswith(start)
        found = F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def tokens(url: Column) -> Column:
    """Distinct tokens of the URL; numbers within path parts count as ``0``."""
    labels = F.transform(F.split("host", r"\."), lambda t: F.concat(F.lit("host:"), t))
    parts = F.transform(F.split("path", "/"), lambda t: F.concat(F.lit("path:"), F.regexp_replace(t, "[0-9]+", "0")))
    fields = F.transform(F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)"), F.lit(1)),
                         lambda t: F.concat(F.lit("field:"), t))
    return F.array_distinct(F.concat(labels, parts, fields))


def inseparable(labelled: DataFrame, min_support: float = MIN_SUPPORT) -> dict[str, str]:
    """Tokens that always occur together in rows of ``tokens``, each with the one that stands for them all.

    Every subset of such tokens would be a rule of its own that says the same. Only tokens with
    enough support are looked at, and there are at most as many of them as a row has tokens on
    average, divided by the support.
    """
    rows = labelled.select("tokens", F.monotonically_increasing_id().alias("id"))
    least = F.lit(min_support * labelled.count())
    # Equal counts and checksums of row numbers mean equal rows.
    seen = (rows.select("id", F.explode("tokens").alias("token")).groupBy("token")
            .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("rows"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("again")))
    groups = (seen.where(F.col("n") >= least).groupBy("n", "rows", "again")
              .agg(F.array_sort(F.collect_list("token")).alias("tokens")).where(F.size("tokens") > 1))
    return {token: r.tokens[0] for r in groups.select("tokens").collect() for token in r.tokens[1:]}


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """(tokens, verdict, confidence, support) learned from rows of ``tokens`` and ``verdict``."""
    mark = "verdict:"
    baskets = labelled.select(F.array_append("tokens", F.concat(F.lit(mark), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    found = model.associationRules.where(F.col("consequent")[0].startswith(mark))
    rules = found.select(F.array_sort("antecedent").alias("tokens"), F.substring(F.col("consequent")[0], len(mark) + 1, 99).alias("verdict"),
                         "confidence", "support").checkpoint()
    shorter = rules.select(F.col("tokens").alias("part"), F.col("verdict").alias("same"), F.col("confidence").alias("sure"))
    shorter = shorter.withColumn("token", F.col("part")[0])
    # A longer rule stays only if it is surer than every shorter rule within it.
    spare = (rules.select("*", F.explode("tokens").alias("token")).join(shorter, "token")
             .where((F.size("part") < F.size("tokens")) & (F.size(F.array_except("part", "tokens")) == 0)
                    & (F.col("sure") >= F.col("confidence")) & (F.col("same") == F.col("verdict"))))
    return rules.join(spare.select("tokens", "verdict"), ["tokens", "verdict"], "left_anti")


def judge_urls(pages: DataFrame, rules: dict[tuple[str, str], str] = RULES, default: str = DEFAULT) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row."""
    spark = pages.sparkSession
    ensure_checkpoint_dir(spark)
    parted = pages.select("page_id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    judged = parted.select("page_id", "host", "path", tokens(F.col("url")).alias("tokens"), fixed_rule(rules).alias("fixed")).checkpoint()
    same = inseparable(judged.where("fixed is not null"))
    if same:
        names = F.create_map(*[F.lit(x) for pair in same.items() for x in pair])
        judged = judged.withColumn("tokens", F.array_distinct(F.transform("tokens", lambda t: F.coalesce(F.try_element_at(names, t), t))))
    labelled = judged.where("fixed is not null").select("tokens", F.col("fixed.verdict").alias("verdict"))
    open_sets = judged.where("fixed is null").select("tokens").distinct()
    frequency = labelled.select(F.explode("tokens").alias("token")).groupBy("token").count()
    mined = mine_rules(labelled)
    rarest = (mined.select("*", F.explode("tokens").alias("token")).join(frequency, "token")
              .groupBy(F.col("tokens").alias("needed"), F.col("verdict").alias("learned"), "confidence", "support")
              .agg(F.min(F.struct("count", "token"))["token"].alias("token")))
    # Written and read again, the index has a known size, from which Spark chooses the join.
    index = new_run_dir(spark, "url-rules") + "/index"
    rarest.write.parquet(index)
    matched = (open_sets.select("tokens", F.explode("tokens").alias("token")).join(spark.read.parquet(index), "token")
               .where(F.size(F.array_except("needed", "tokens")) == 0).groupBy("tokens")
               .agg(F.max(F.struct("confidence", "support", "needed", "learned"))["learned"].alias("learned")))
    return judged.join(matched, "tokens", "left").select(
        "page_id", "host", "path", F.col("fixed.rule").alias("rule"),
        F.coalesce("fixed.verdict", "learned", F.lit(default)).alias("verdict"))
