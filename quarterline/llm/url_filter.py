"""Judge URLs by rules, and the others by how they read, in DataFrame functions only.

Two character language models, one of accepted and one of rejected URLs, give
each URL a log-likelihood ratio per character.  Both are variable-order Markov
models: the probability of a character is that after the last three characters,
smoothed with the one after two, and so on down to none.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterline.llm.store import stored

#: Rules as (host and path, verdict).
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
#: Words that mark a host as one to reject.  They only label URLs to learn from; the models judge.
REJECTED_WORDS = ("casino", "bets", "poker", "pills", "viagra", "porn", "xxx", "ads", "track", "warez", "crack")
#: Characters that the models tell apart.  Digits count as 0 and all others as ?, so there are 31^4 contexts with
#: their next character at most.
LETTERS = "abcdefghijklmnopqrstuvwxyz"
OTHER_MARKS = ".-/"
ORDER = 3
#: How much the shorter context weighs against the counts of the longer one.
SMOOTHING = 2.0
#: Bins in which scores are counted to find the threshold.
BINS = 2000
SCORE_RANGE = 5.0


def after_scheme(url: Column) -> Column:
    """What follows ``://`` in a URL, or nothing."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without ``://``."""
    rest = after_scheme(url)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, LETTERS.upper(), LETTERS), path


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, or null.

    A rule fits its host and all subdomains, if the path starts with the rule's.
    Of equally long rules the first wins.
    """
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        rule_host, slash, rule_path = rule.partition("/")
        fits.append(((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path))
    struct = lambda r: F.struct(F.lit(r[0]).alias("rule"), F.lit(r[1]).alias("verdict"))
    ordered = sorted(rules, key=lambda r: -len(r[0]))
    return F.coalesce(*(F.when(fit, struct(r)) for fit, r in zip(fits, ordered)))


def _grams(address: Column) -> Column:
    """Every character of a URL after its scheme, query and fragment included, with the three before it."""
    text = F.regexp_replace(F.lower(address), "[0-9]", "0")
    text = F.concat(F.lit("/" * ORDER), F.regexp_replace(text, r"[^a-z0./\-]", "?"))
    places = F.when(F.length(text) > ORDER, F.sequence(F.lit(1), F.length(text) - ORDER))  # an empty address has none
    return F.transform(places, lambda i: F.substring(text, i, F.lit(ORDER + 1)))


def _log_ratios(counts: DataFrame) -> DataFrame:
    """Log of the character's probability in the accepted over the rejected model, for every gram.

    ``counts`` has gram and, for either half of the URLs, accepted and rejected.  ``ratio0`` and
    ``ratio1`` are for URLs of that half and come from the counts of the other one.  Each order is
    counted from the one above by cutting off the first character.
    """
    kinds = [f"{kind}{half}" for half in (0, 1) for kind in ("accepted", "rejected")]
    counts = counts.select("gram", *(F.col(k).cast("double") for k in kinds))
    alphabet = len(LETTERS) + len(OTHER_MARKS) + 2
    known = counts.select("gram")
    totals = counts.agg(*(F.coalesce(F.sum(k), F.lit(0.0)).alias(k) for k in kinds)).first().asDict()
    probability = {kind: F.lit(1.0 / alphabet) for kind in kinds}
    for order in range(ORDER + 1):
        gram, context = F.right(F.col("gram"), F.lit(order + 1)), F.substring(F.right(F.col("gram"), F.lit(order + 1)), F.lit(1), F.lit(order))
        sums = lambda key, name: counts.groupBy(key.alias(f"{name}_gram")).agg(*(F.sum(k).alias(f"{k}_{name}") for k in kinds))
        known = known.join(sums(gram, f"n{order}"), gram == F.col(f"n{order}_gram"))
        if order:
            known = known.join(sums(context, f"of{order}"), context == F.col(f"of{order}_gram"))
        of = {k: F.col(f"{k}_of{order}") if order else F.lit(n) for k, n in totals.items()}
        probability = {k: (F.col(f"{k}_n{order}") + SMOOTHING * p) / (of[k] + SMOOTHING) for k, p in probability.items()}
    ratio = lambda half: F.log(probability[f"accepted{half}"] / probability[f"rejected{half}"])
    return known.select("gram", ratio(1).alias("ratio0"), ratio(0).alias("ratio1"))


def _threshold(scored: DataFrame) -> float:
    """The score at which the shares of accepted URLs below and rejected URLs above are smallest together.

    Found from counts per score bin, whose number is fixed.  Without examples of
    either kind nothing is rejected.
    """
    place = F.least(F.lit(BINS - 1), F.greatest(F.lit(0), F.floor((F.col("score") / SCORE_RANGE + 1) / 2 * BINS))).alias("bin")
    bins = {r[0]: (r[1], r[2]) for r in scored.groupBy(place).agg(F.sum(1 - F.col("bad")), F.sum("bad")).collect()}
    good, bad = (sum(b[k] for b in bins.values()) for k in (0, 1))
    if not good or not bad:
        return -math.inf
    best, start, end, below, caught = 2.0, 0, 0, 0, 0
    for i in range(BINS + 1):
        # Accepted URLs are the ones to spare: one of them counts as ten rejected ones.
        loss = 10 * below / good + 1 - caught / bad
        if loss < best:
            best, start = loss, i
        end = i if loss == best else end
        below, caught = below + bins.get(i, (0, 0))[0], caught + bins.get(i, (0, 0))[1]
    return ((start + end) / 2 / BINS * 2 - 1) * SCORE_RANGE


def judge_urls(pages: DataFrame, page_id: str = "page_id", url: str = "url", rules: Sequence[tuple[str, str]] = RULES,
               rejected_words: Sequence[str] = REJECTED_WORDS) -> DataFrame:
    """Allow or block every URL.

    The longest fitting rule decides.  Without one, the URL is blocked if its
    log-likelihood difference per character falls below a threshold.  The models
    learn from the URLs whose host does or does not have one of ``rejected_words``
    as a whole part.  There is a pair of models for either half of the URLs, so no URL is
    scored by one that has seen it, and the threshold is set on such scores.  A null
    or malformed URL has an empty host and path, reads neither way and is
    allowed.  Repeated rows stay repeated.

    Returns the id, host, path, rule, verdict and score.
    """
    host, path = host_and_path(F.col(url))
    parts = pages.select(F.col(page_id).alias("id"), host.alias("host"), path.alias("path"), after_scheme(F.col(url)).alias("address"))
    labelled = reduce(lambda a, b: a | b, (F.col("host").rlike(f"(^|[^a-z]){w}([^a-z]|$)") for w in rejected_words), F.lit(False))
    half = F.pmod(F.xxhash64("address"), F.lit(2))  # equal URLs lie in the same half
    rows = stored(parts.withColumns({"row": F.monotonically_increasing_id(), "bad": labelled.cast("long"), "half": half}), "urls")
    grams = rows.select("row", "bad", "half", F.explode(_grams(F.col("address"))).alias("gram"))
    inside = lambda value, h: F.sum(F.when(F.col("half") == h, value).otherwise(0))
    counts = grams.groupBy("gram").agg(*(inside(value, h).alias(f"{kind}{h}") for h in (0, 1)
                                         for kind, value in (("accepted", 1 - F.col("bad")), ("rejected", F.col("bad")))))
    ratios = stored(_log_ratios(stored(counts, "url-grams")), "url-model")
    # The model has 31^4 rows of a few bytes at most.
    scores = grams.join(F.broadcast(ratios), "gram").groupBy("row", "bad").agg(
        F.avg(F.when(F.col("half") == 0, F.col("ratio0")).otherwise(F.col("ratio1"))).alias("score"))
    scores = stored(scores, "url-scores")
    threshold = _threshold(scores)
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    judged = rows.join(scores.select("row", "score"), "row", "left").withColumn("fit", rule)
    by_model = F.when(F.col("score") < threshold, "block").otherwise("allow")
    return judged.select(F.col("id").alias(page_id), "host", "path", F.col("fit.rule").alias("rule"),
                         F.coalesce("fit.verdict", by_model).alias("verdict"), "score")
