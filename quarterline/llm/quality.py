"""Document quality by weak supervision, in DataFrame functions only.

Simple rules look at a document and vote good, bad or abstain.  None is right
all the time, so instead of demanding that a document passes all of them, the
accuracy of every rule is estimated from how the rules agree across the corpus
and a document is kept by its posterior probability of being good.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterline.llm.store import SPACE, WORD, stored

#: Per rule: its vote (1 good, -1 bad), the ratio of two counts it looks at and the range in which it casts the
#: vote.  Outside the range it abstains.
RULES = {
    "many_symbols": (-1, "n_symbols", "n_words", 0.1, math.inf),
    "runs_of_marks": (-1, "n_runs", "n_words", 0.05, math.inf),
    "bare_marks": (-1, "n_bare", "n_words", 0.15, math.inf),
    "many_exclamations": (-1, "n_marks", "n_words", 0.25, math.inf),
    "many_capitals": (-1, "n_capitals", "n_words", 1.0, math.inf),
    "many_repeats": (-1, "n_repeat_words", "n_words", 0.45, math.inf),
    "many_repeated_lines": (-1, "n_dup_lines", "n_lines", 0.4, math.inf),
    "long_words": (-1, "word_chars", "n_words", 12.0, math.inf),
    "few_distinct_words": (-1, "n_distinct", "n_words", 0.0, 0.2),
    "sentences": (1, "n_stops", "n_words", 0.02, 0.25),
    "finished_lines": (1, "n_finished", "n_lines", 0.95, 1.0),
}
#: By vote: how often a rule is expected to cast it on good and on bad documents, before any are seen.
EXPECTED = {1: (0.9, 0.6), -1: (0.002, 0.2)}
#: The weight of these expectations, as a share of the number of documents.
PRIOR_WEIGHT = 0.1
#: A rule that votes bad condemns this share of good documents at most.
FALSE_ALARMS = 0.01
SYMBOLS = r"[#*$%&|<>]"
#: Characters other than letters, digits and white space: three or more in a row, and words of nothing else.
MARK = r"[^\p{L}\p{M}\p{N}\x20\x09-\x0D]"
RUN = MARK + "{3,}"
BARE = rf"(?<![^\x20\x09-\x0D]){MARK}+(?![^\x20\x09-\x0D])"
FINISHED = r"""[.!?:…。！？]["')\]»”’]*[\x20\x09-\x0D]*$"""


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by the counts that the rules look at, over the whole text.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_lines`` and ``n_dup_lines`` (lines with a word, and those equal to an
    earlier one), ``n_repeat_words`` (words covered by three-word windows that
    the text has more than once), ``n_distinct`` (different words), ``n_capitals``, ``n_marks``
    (exclamation and question marks), ``n_stops`` (full stops), ``n_runs`` (three marks or more in a row), ``n_bare`` (words
    of marks alone) and ``n_finished`` (lines that end like a sentence).  A null text counts as empty.  Three-word windows are
    compared by 64-bit hash.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    word = lambda i: F.get("_words", i)
    beside = lambda k: F.get("_sorted", k)["h"]
    # Each step is a projection of its own, so that no array is computed again for every element of another,
    # and drops what later steps do not need.
    found = docs.withColumns({
        "_words": F.array_remove(F.split(t, SPACE), ""),
        "_lines": F.filter(F.split(t, "\n"), lambda line: line.rlike(WORD)),
        "n_symbols": F.regexp_count(t, F.lit(SYMBOLS)).cast("long"),
        "n_capitals": F.regexp_count(t, F.lit("[A-Z]")).cast("long"),
        "n_marks": F.regexp_count(t, F.lit("[!?]")).cast("long"),
        "n_stops": F.regexp_count(t, F.lit("[.]")).cast("long"),
        "n_runs": F.regexp_count(t, F.lit(RUN)).cast("long"),
        "n_bare": F.regexp_count(t, F.lit(BARE)).cast("long"),
    })
    found = found.drop(text).withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_distinct": F.size(F.array_distinct("_words")).cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_finished": F.size(F.filter("_lines", lambda line: line.rlike(FINISHED))).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.transform(F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0))),
                                lambda w, i: F.xxhash64(w, word(i + 1), word(i + 2))),
    }).drop("_words", "_lines")
    found = found.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("_windows")
    found = found.withColumn("_repeats", F.sort_array(F.filter(F.transform(
        "_sorted", lambda e, k: F.when((e["h"] == beside(k - 1)) | (e["h"] == beside(k + 1)), e["i"])), lambda i: i.isNotNull())))
    covered = F.aggregate(
        F.transform("_repeats", lambda i, k: F.least(F.lit(3), F.coalesce(F.get("_repeats", k + 1) - i, F.lit(3)))),
        F.lit(0), lambda total, n: total + n)
    return found.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_sorted", "_repeats")


def base_failed() -> Column:
    """Documents that no vote can save: under 50 words, or over half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def votes() -> list[Column]:
    """For each rule, whether it casts its vote."""
    return [((F.col(of) > 0) & (F.col(part) >= low * F.col(of)) & (F.col(part) <= high * F.col(of))).alias(name)
            for name, (_, part, of, low, high) in RULES.items()]


def estimate_rates(patterns: dict[tuple[bool, ...], int], rounds: int = 200) -> tuple[float, list[tuple[float, float]]]:
    """Share of good documents, and how often each rule votes on good and on bad ones.

    Expectation-maximisation over ``patterns``, the number of documents with each
    combination of votes; its size depends on the number of rules alone.  Rules
    are taken to err independently.  ``EXPECTED`` and ``FALSE_ALARMS`` tell the two
    classes apart; without documents the expectations come back.
    """
    share, rates = 0.9, [EXPECTED[rule[0]] for rule in RULES.values()]
    total = sum(patterns.values())
    extra = PRIOR_WEIGHT * total
    for _ in range(rounds if total else 0):
        good, voted = 0.0, [[0.0, 0.0] for _ in RULES]
        for pattern, n in patterns.items():
            p = 1 / (1 + math.exp(-log_odds(pattern, share, rates)))
            good += n * p
            for counts, cast in zip(voted, pattern):
                counts[0] += cast * n * p
                counts[1] += cast * n * (1 - p)
        share = (good + 0.9 * extra) / (total + extra)
        rates = [tuple((count + extra * expected) / (of + extra) for count, of, expected in zip(counts, (good, total - good), EXPECTED[rule[0]]))
                 for counts, rule in zip(voted, RULES.values())]
        rates = [(min(of_good, FALSE_ALARMS), max(of_bad, 2 * FALSE_ALARMS)) if rule[0] < 0 else (of_good, of_bad)
                 for (of_good, of_bad), rule in zip(rates, RULES.values())]
    return share, rates


def log_odds(pattern: tuple[bool, ...], share: float, rates: list[tuple[float, float]]) -> float:
    """Log odds that a document with these votes is good."""
    return math.log(share / (1 - share)) + sum(
        math.log(good / bad) if cast else math.log((1 - good) / (1 - bad)) for cast, (good, bad) in zip(pattern, rates))


def judge(measured: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``base_failed``, ``p_good`` and ``kept`` to documents with their measures.

    The votes of all documents that pass the base rules are counted by
    combination; only these counts, 2 to the power of the number of rules at
    most, reach the driver.
    """
    cast = measured.withColumn("base_failed", base_failed())
    counted = cast.filter(~F.col("base_failed")).groupBy(*votes()).count().collect()
    share, rates = estimate_rates({tuple(row[:-1]): row[-1] for row in counted})
    odds = F.lit(math.log(share / (1 - share)))
    for vote, (good, bad) in zip(votes(), rates):
        odds = odds + F.when(vote, math.log(good / bad)).otherwise(math.log((1 - good) / (1 - bad)))
    return cast.withColumn("p_good", 1 / (1 + F.exp(-odds))).withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= threshold))


def score_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Id, measures and verdict of every document; repeated rows stay repeated."""
    return judge(stored(with_measures(docs.select(doc_id, text), text), "quality"))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that the rules keep, with their columns unchanged."""
    held = docs.select(F.struct(*docs.columns).alias("_row"), F.col(text).alias("_text"))
    judged = judge(stored(with_measures(held, "_text"), "quality-rows"))
    return judged.filter("kept").select("_row.*")
