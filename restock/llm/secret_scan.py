"""Secret scans: assigned passwords, access keys, long hex strings and random-looking tokens.

Three patterns find secrets that announce themselves. Others are told from ordinary
identifiers by their characters: two Markov models of character pairs, one learned from
random strings and one from ordinary words, give a token the mean log-likelihood ratio of
its transitions. Labelled strings train both, and others set the ratio from which a token
counts as a secret. Runs without any letter are numbers or rulers and are not judged.

Positions count characters and end exclusively. Everything runs as DataFrame operations.
A null text counts as empty and has no spans. Repeated rows are scanned each for itself.
Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Runs are matched whole, so a length in the pattern equals a check afterwards.
ACCESS = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
#: Kind: pattern, group whose length counts, least length of it. The order settles equal starts.
KINDS = {"assign": (ASSIGNED, 2, 12), "access": (ACCESS, 0, 18), "hex": (HEX, 0, 16)}
#: Tokens that the Markov models judge: long runs with a letter.
CANDIDATE = "(?<![A-Za-z0-9+/_-])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{16,}"
RANDOM = "random"
#: Names, compounds and paths.
ORDINARY_WORD = "[A-Za-z+/_-]{8,}"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-"
#: Least mean log-likelihood ratio, in nats per transition, of a random string where no samples set it.
THRESHOLD = 0.5
#: Share of unseen ordinary samples that may pass for random.
FALSE_ALARMS = 0.01
#: Decimals of the ratios that set the limit; so few distinct ones are counted, whatever the number of samples.
RATIO_DIGITS = 4
#: Transitions from each character that count as drawn by the second character's frequency alone.
PRIOR_STEPS = 10
SPANS = "array<struct<start:bigint,end:bigint,kind:string,value:string>>"


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with all before it, by an associative function.

    Every step reaches back twice as far as the last one, so the work grows with n log n.
    """
    # As the only element of an array, the values are worked out once, not at each mention.
    def reach(given: Column) -> Column:
        steps = F.filter(F.array(*[F.lit(1 << k) for k in range(31)]), lambda step: step < F.size(given))
        return F.aggregate(steps, given, lambda done, step: F.transform(
            done, lambda v, i: F.when(i < step, v).otherwise(combine(F.get(done, i - step), v))))

    return F.get(F.transform(F.array(values), reach), F.lit(0))


def spans(text: Column, kind: str, pattern: str, group: int = 0, least: int = 1) -> Column:
    """Array of (start, end, kind, value) of the matches whose group has at least ``least`` characters."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    measured = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    # The text between the matches gives their places: each ends after all gaps and matches up to it.
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(whole))
    length = lambda part: F.length(part).cast("bigint")
    ends = running(F.zip_with(gaps, whole, lambda gap, match: length(gap) + length(match)), lambda a, b: a + b)
    matches = F.filter(F.arrays_zip(ends.alias("end"), whole.alias("whole"), measured.alias("value")),
                       lambda m: F.length(m["value"]) >= least)
    found = F.transform(matches, lambda m: F.struct((m["end"] - F.length(m["whole"])).alias("start"), m["end"].alias("end"),
                                                    F.lit(kind).alias("kind"), m["value"].alias("value")))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPANS))


def known_spans(text: Column) -> Column:
    """Spans of all kinds that announce themselves, by start and then by kind."""
    order = F.create_map(*[F.lit(x) for n, kind in enumerate(KINDS) for x in (kind, n)])
    found = F.transform(F.flatten(F.array(*[spans(text, kind, *rule) for kind, rule in KINDS.items()])),
                        lambda s: F.struct(s["start"].alias("start"), order[s["kind"]].alias("order"), s.alias("span")))
    return F.transform(F.array_sort(found), lambda s: s["span"])


def labelled_samples(docs: DataFrame) -> DataFrame:
    """(token, is_random), each once: all values of announced secrets, and all ordinary words of the texts around them."""
    rows = docs.select("text", known_spans(F.col("text")).alias("known")).where(F.size("known") > 0)
    values = F.transform("known", lambda s: F.struct(s["value"].alias("token"), F.lit(True).alias("is_random")))
    ordinary = F.transform(F.regexp_extract_all("text", F.lit(ORDINARY_WORD), F.lit(0)),
                           lambda w: F.struct(w.alias("token"), F.lit(False).alias("is_random")))
    # Any word may be written in capitals, as names of constants are.
    capitals = F.transform(ordinary, lambda w: F.struct(F.upper(w["token"]).alias("token"), w["is_random"].alias("is_random")))
    return rows.select(F.inline(F.concat(values, ordinary, capitals))).distinct()


def _symbols(token: Column) -> Column:
    """Numbers of the token's characters in the alphabet, from 1; 0 for others."""
    return F.transform(F.split(token, ""), lambda c: F.when(c == "", 0).otherwise(F.position(c, F.lit(ALPHABET))))


def train(samples: DataFrame, smoothing: float = 0.5) -> list[float]:
    """Log-likelihood ratio of every transition between two characters, random against ordinary.

    ``samples`` has ``token`` and ``is_random``; rows with a null are left out.
    """
    size = len(ALPHABET) + 1
    symbols = samples.where("token is not null and is_random is not null").select("is_random", _symbols(F.col("token")).alias("s"))
    steps = F.zip_with(F.slice("s", F.lit(1), F.size("s") - 1), F.slice("s", F.lit(2), F.size("s") - 1), lambda a, b: a * size + b)
    rows = (symbols.where(F.size("s") > 1).select("is_random", F.explode(steps).alias("step"))
            .groupBy("is_random", "step").count().collect())  # at most two rows for each pair of characters
    counts = {label: np.zeros((size, size)) for label in (True, False)}
    for row in rows:
        counts[row.is_random][divmod(row.step, size)] += row["count"]

    def log_probs(seen: np.ndarray) -> np.ndarray:
        # A pair that was never seen is as likely as its second character.
        second = (seen.sum(axis=0) + smoothing) / (seen.sum() + smoothing * size)
        return np.log((seen + PRIOR_STEPS * second) / (seen.sum(axis=1, keepdims=True) + PRIOR_STEPS))

    if counts[False].any():
        counts[False] += PRIOR_STEPS * np.eye(size)  # placeholders repeat one character
    # The samples use few alphabets, such as hex digits; other random strings may use any.
    random = np.logaddexp(log_probs(counts[True]), -np.log(size)) - np.log(2)
    return np.round(random - log_probs(counts[False]), 9).ravel().tolist()


def randomness(token: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of the token's transitions."""
    size = len(ALPHABET) + 1
    table = F.lit(np.array(ratios))
    s = _symbols(token)
    each = F.zip_with(F.slice(s, F.lit(1), F.length(token) - 1), F.slice(s, F.lit(2), F.length(token) - 1),
                      lambda a, b: F.get(table, a * size + b))
    return F.aggregate(each, F.lit(0.0), lambda total, r: total + r) / (F.length(token) - 1)


def fitted_threshold(samples: DataFrame, ratios: list[float]) -> float:
    """The least ratio that few of the ordinary ones among unseen samples reach, but no less than even odds."""
    scores = samples.where("not is_random and length(token) > 1").select(randomness(F.col("token"), ratios).alias("score"))
    counted = scores.groupBy(F.round("score", RATIO_DIGITS).alias("score")).count()
    limit = counted.agg(F.percentile("score", 1 - FALSE_ALARMS, F.col("count"))).first()[0]
    return THRESHOLD if limit is None else max(limit, 0.0)


def fresh(tokens: Column, known: Column) -> Column:
    """The tokens that don't overlap any known span."""
    span = lambda at, end, token: F.struct(at.alias("at"), end.alias("end"), token.alias("token"))
    none = F.lit(None).cast(SPANS[len("array<") : -1])
    # By where they begin, but tokens by where they end: then a token comes after all spans that begin before its end.
    order = F.array_sort(F.concat(F.transform(known, lambda k: span(k["start"], k["end"], none)),
                                  F.transform(tokens, lambda t: span(t["end"], F.lit(0).cast("bigint"), t))))
    furthest = running(F.transform(order, lambda s: s["end"]), F.greatest)
    apart = F.filter(F.arrays_zip(order.alias("span"), furthest.alias("furthest")),
                     lambda s: s["span"]["token"].isNotNull() & (s["furthest"] <= s["span"]["token"]["start"]))
    return F.transform(apart, lambda s: s["span"]["token"])


def find_secrets(docs: DataFrame, ratios: list[float], threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, known, spans): announced secrets, and all secrets, as (start, end, kind, value) by start."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", known_spans(text).alias("known"), spans(text, RANDOM, CANDIDATE).alias("tokens"))
    found = F.filter(fresh(F.col("tokens"), F.col("known")), lambda t: randomness(t["value"], ratios) >= threshold)
    return rows.select("doc_id", "known", F.when(F.size("tokens") > 0, F.array_sort(F.concat("known", found)))
                       .otherwise(F.col("known")).alias("spans"))
