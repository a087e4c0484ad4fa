"""License scans: runs of words that contain most of a license template's words.

An exact set-similarity join finds the windows of a text whose word sets hold at least a given
share of a template's word set. A window has twice the template's length and starts at any
word; line breaks don't end it. Words are ordered from rare to frequent over the whole
collection. If a window holds enough of a template, one of the template's rarest words must
be in it; so only the surroundings of such words are searched, and only in texts that hold
enough of a template at all. Short phrases are looked up beside the templates, word by word.

Everything runs as DataFrame operations. A null text counts as empty: no words and no
labels. Rows that share a doc_id are labelled each by its own text. Equal templates both
report their label. Other columns are ignored.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of digits, lower-case letters and characters outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Notices that licenses ask to be placed in a work, with the label each stands for.
TEMPLATES = {
    "This work is licensed under the GNU General Public License, version 3.": "gpl-3.0",
    "Licensed under the Apache License, Version 2.0.": "apache-2.0",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc-4.0",
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by-4.0",
    "Released under the MIT License.": "mit-notice",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit-grant",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2.0",
}
#: Share of a template's words that a window must hold.
CONTAINMENT = 0.8
#: Words in a window for each word of the template; the rest leaves room for words between them.
ROOM = 2
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0))


def phrase_places(tokens: Column, phrase: str) -> Column:
    """Word positions at which the phrase's words stand one after the other."""
    parts = phrase.split()
    first = F.filter(F.sequence(F.lit(1), F.size(tokens)), lambda i: F.get(tokens, i - 1) == parts[0])
    rest = lambda i: F.slice(tokens, i, len(parts)) == F.array(*map(F.lit, parts))
    return F.transform(F.filter(first, rest), lambda i: (i - 1).cast("long"))


def template_words(session, templates: dict[str, str]) -> list:
    """Rows of label, width (words in a window) and set (distinct words), one for each template with words."""
    notices = [F.struct(F.lit(t).alias("template"), F.lit(label).alias("label")) for t, label in templates.items()]
    rows = session.range(1, numPartitions=1).select(F.inline(F.array(*notices))).withColumn("words", words(F.col("template")))
    return rows.where(F.size("words") > 0).select(
        "label", (F.size("words") * ROOM).alias("width"), F.array_distinct("words").alias("set")).collect()


def matching_windows(docs: DataFrame, templates: dict[str, str] = TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """(doc_id, label, share): templates that a window of the document contains, with the best share."""
    notices = template_words(docs.sparkSession, templates) if templates else []
    if not notices:
        return docs.select("doc_id", F.lit("").alias("label"), F.lit(0.0).alias("share")).limit(0)
    listed = lambda values: F.array(*map(F.lit, values))
    needed = lambda notice: max(ceil(len(notice.set) * containment), 1)
    known = listed(sorted({w for n in notices for w in n.set}))
    # Length filter: a text without enough of a template's words has no window with them.
    enough = lambda held: reduce(Column.__or__, [F.size(F.array_intersect(held, listed(n.set))) >= needed(n) for n in notices])
    places = F.filter(F.transform("tokens", lambda w, i: F.struct(i.alias("at"), w.alias("word"))),
                      lambda p: F.array_contains(known, p["word"]))
    # As the only element of an array, a text's words are looked for once, not once for each template.
    texts = (docs.where(F.exists(F.array(F.array_intersect(words(F.col("text")), known)), enough))
             .select("doc_id", words(F.col("text")).alias("tokens")).select("doc_id", places.alias("places")).checkpoint())
    frequency = texts.select(F.explode("places.word").alias("word")).groupBy("word").count()
    counts = {r.word: r["count"] for r in frequency.collect()}  # at most one row per template word
    # Prefix filter: a window may lack all but the needed words, so it holds one of the rarest of one more.
    rarest = lambda n: sorted(n.set, key=lambda w: (counts.get(w, 0), w))[: len(n.set) - needed(n) + 1]
    wanted = docs.sparkSession.range(1, numPartitions=1).select(F.inline(F.array(*[
        F.struct(F.lit(w).alias("word"), F.lit(n.label).alias("label"), F.lit(n.width).alias("width"),
                 F.lit(needed(n)).alias("needed"), listed(n.set).alias("set")) for n in notices for w in rarest(n)])))
    rare, reach = listed(sorted({w for n in notices for w in rarest(n)})), max(n.width for n in notices)
    near = lambda p, i: F.when(F.array_contains(rare, p["word"]), F.struct(
        p["word"].alias("word"), F.slice("places", F.greatest(i - reach + 2, F.lit(1)), F.lit(2 * reach - 1)).alias("near")))
    around = texts.select("doc_id", F.explode(F.filter(F.transform("places", near), lambda a: a.isNotNull())).alias("a"))
    shared = lambda held: F.size(F.array_intersect(F.transform(held, lambda p: p["word"]), F.col("set")))
    window = lambda s: F.filter("near", lambda p: (p["at"] >= s["at"]) & (p["at"] < s["at"] + F.col("width")))
    best = F.array_max(F.transform("near", lambda s: shared(window(s))))
    return (around.select("doc_id", "a.word", "a.near").join(F.broadcast(wanted), "word").where(shared(F.col("near")) >= F.col("needed"))
            .select("doc_id", "label", "needed", F.size("set").alias("size"), best.alias("best")).where("best >= needed")
            .groupBy("doc_id", "label").agg(F.max(F.col("best") / F.col("size")).alias("share")))


def license_scan(docs: DataFrame, templates: dict[str, str] = TEMPLATES, phrases: dict[str, str] = PHRASES,
                 containment: float = CONTAINMENT) -> DataFrame:
    """One row per document: words, phrase places with their first and last word, labels, best score."""
    # A document without any phrase's words in this order, whatever stands between them, is not searched.
    gap = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    likely = "|".join(gap.join(p.split()) for p in phrases)
    text = F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER)
    # Documents that share an id are told apart by their texts.
    keyed = docs.select("doc_id", "text", F.struct("doc_id", F.xxhash64("text")).alias("key"))
    base = keyed.select("doc_id", "key", F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
                       F.when(text.rlike(likely), F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("tokens"))
    places = F.array(*[F.struct(phrase_places(F.col("tokens"), p).alias("at"), F.lit(label).alias("label"))
                       for p, label in phrases.items()])
    places_found = F.when(F.col("tokens").isNotNull(), F.filter(places, lambda p: F.size(p["at"]) > 0))
    base = base.select("doc_id", "key", "n_words", F.coalesce(places_found, F.array().cast(
        "array<struct<at:array<bigint>,label:string>>")).alias("found"))
    starts = F.flatten(F.transform("found", lambda p: p["at"]))
    base = base.select(
        "doc_id", "key", "n_words", F.size(starts).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), F.array_sort(F.array_distinct(F.transform("found", lambda p: p["label"]))).alias("base"))
    found = (matching_windows(keyed.select(F.col("key").alias("doc_id"), "text"), templates, containment).groupBy(F.col("doc_id").alias("id"))
              .agg(F.collect_set("label").alias("more"), F.max("share").alias("share")))
    labels = F.array_sort(F.array_union("base", F.coalesce("more", F.array().cast("array<string>"))))
    score = F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0)))
    return base.join(found, F.col("key").eqNullSafe(F.col("id")), "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"), score.alias("score"))
