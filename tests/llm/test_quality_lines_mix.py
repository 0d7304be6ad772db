"""Quality votes, passage removal and source mixing."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarterline.llm import quality
from quarterline.llm.line_chunks import passages, remove_repeated_passages
from quarterline.llm.mixing import mix, mixed_documents, share_out
from quarterline.llm.quality import keep_good, score_quality

SCHEMA = "doc_id long, text string, source string, first int, cuts string"


def prose(seed, n=90):
    return " ".join(f"word{(seed * 31 + i * i) % 997}" + ("." if i % 9 == 8 else "") for i in range(n))


def docs_of(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, source, 1, "x") for i, t in enumerate(texts)], SCHEMA)


def test_measures_equal_a_plain_count(spark):
    texts = [prose(1), "a b c a b c\n\nx\nx\n x", "", None, " \n\t ", "a b", "a a a a", "é" * 9 + " #%| !?", ("again and again " * 4000)]
    for row in score_quality(docs_of(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.split()]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_votes_reject_junk_and_keep_prose(spark):
    good = [prose(i) for i in range(60)]
    junk = [re.sub(r" ", "### ", prose(i)) for i in range(100, 106)]
    docs = docs_of(spark, good + junk)
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(60))
    assert keep_good(docs.limit(0)).count() == 0


def test_passages_do_not_move_with_text_before_them():
    lines = [prose(i, 8) for i in range(60)]
    plain, shifted = set(passages(lines)), {(a - 3, b - 3) for a, b in passages(["new", "lines", "here", *lines])}
    assert plain == {(a, b) for a, b in shifted if a >= 0}
    assert max(b for _, b in plain) == 60 and len(plain) > 10


def test_short_shared_passages_go_whole(spark):
    texts, expected = [], []
    for n in range(2, 7):
        block = "\n".join(prose(1000 * n + i, 60 // n + 1) for i in range(n))
        around = [[prose(100 * n + 10 * k + i, 9) for i in range(4)] for k in range(2)]
        texts += ["\n".join([*a[:2], block, *a[2:]]) for a in around]
        expected += [texts[-2], "\n".join(around[1])]
    a, b = prose(7001, 25), prose(7002, 25)
    texts += [f"{a}\n\n{b}\n\nother", f"\n{a}\n\n{b}\n\n", "r\nr\nr"]
    expected += [f"{a}\n\n{b}\n\nother", "", "r\nr\nr"]
    left = {r.doc_id: r.text for r in remove_repeated_passages(docs_of(spark, texts)).collect()}
    assert [left[i] for i in range(len(texts))] == expected


def test_the_first_copy_of_a_passage_stays_whole_and_short_ends_stay(spark):
    a, b, c = (prose(8000 + i, 30) for i in range(3))
    functions = [f"def f{i}():\n    do(x{i}) {{\n  }}\n}}" for i in range(2)]
    texts = [f"{a}\n{b}", f"{a}\n{b}\n{c}", f"{b}\n{c}", *functions]
    left = {r.doc_id: r.text for r in remove_repeated_passages(docs_of(spark, texts)).collect()}
    assert [left[i] for i in range(5)] == [texts[0], f"{b}\n{c}", "", *functions]


def test_every_passage_is_left_somewhere(spark):
    draw = random.Random(3)
    lines = [prose(9000 + i, 25) for i in range(12)]
    texts = ["\n".join(lines[at:at + draw.randint(1, 6)]) for at in (draw.randrange(12) for _ in range(40))]
    left = [r.text for r in remove_repeated_passages(docs_of(spark, texts)).collect()]
    for first, second in {pair for t in texts for pair in zip(t.split("\n"), t.split("\n")[1:])}:
        assert sum(f"{first}\n{second}" in t for t in left) >= 1
    assert sum(map(len, left)) < sum(map(len, texts)) / 2


def test_posterior_equals_expectation_maximisation_over_single_documents(spark):
    """Made-up votes are drawn with known rates; the plain version goes through the documents one by one."""
    draw, rules = random.Random(11), list(quality.RULES.values())
    votes = []
    for _ in range(400):
        good = draw.random() < 0.8
        votes.append(tuple(draw.random() < (0.95 if good else 0.3) if rule[0] > 0 else draw.random() < (0.004 if good else 0.5) for rule in rules))
    share, rates = 0.9, [quality.EXPECTED[rule[0]] for rule in rules]
    for _ in range(200):
        chance = []
        for vote in votes:
            good, bad = share, 1 - share
            for cast, (g, b) in zip(vote, rates):
                good, bad = good * (g if cast else 1 - g), bad * (b if cast else 1 - b)
            chance.append(good / (good + bad))
        weight = quality.PRIOR_WEIGHT * len(votes)
        share = (sum(chance) + 0.9 * weight) / (len(votes) + weight)
        rates = []
        for k, rule in enumerate(rules):
            g = (sum(p for p, v in zip(chance, votes) if v[k]) + weight * quality.EXPECTED[rule[0]][0]) / (sum(chance) + weight)
            b = (sum(1 - p for p, v in zip(chance, votes) if v[k]) + weight * quality.EXPECTED[rule[0]][1]) / (len(votes) - sum(chance) + weight)
            rates.append((min(g, quality.FALSE_ALARMS), max(b, 2 * quality.FALSE_ALARMS)) if rule[0] < 0 else (g, b))
    got_share, got_rates = quality.estimate_rates(Counter(votes))
    assert got_share == pytest.approx(share) and 0.7 < share < 0.9
    assert np.allclose(got_rates, rates)


def test_shared_passages_stay_once(spark):
    long_line, block = prose(5, 60), "\n".join(prose(i, 12) for i in range(200, 220))
    texts = [f"{prose(1, 9)}\n{long_line}\n{prose(2, 9)}", f"{prose(3, 9)}\n{long_line}\nshort", f"{prose(4, 9)}\n{block}", f"{prose(6, 9)}\n{block}\nend",
             "short\nother", None, "", f"{long_line}\n{long_line}"]
    docs = docs_of(spark, texts)
    result = remove_repeated_passages(docs)
    assert result.columns == docs.columns
    left = {r.doc_id: r.text for r in result.collect()}
    assert left[0] == texts[0] and left[2] == texts[2] and left[4] == texts[4] and left[5] is None and left[6] == ""
    assert left[1] == f"{prose(3, 9)}\nshort" and left[7] == ""
    assert left[3].startswith(prose(6, 9)) and len(left[3]) < len(texts[3]) / 2
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_targets_stop_at_three_times_a_source():
    targets = share_out({"a": 100, "b": 5, None: 40, "c": 0}, (5, 2, 1), 3)
    assert targets == {"a": 65, "b": 15, "c": 0, None: 65}


def test_sources_come_near_their_targets_and_reruns_agree(spark):
    rows = [(i, prose(i, 5 + i * 7 % 90), s, 1, "x") for i, s in enumerate(["a"] * 150 + ["b"] * 40 + ["c"] * 60 + [None] * 30)]
    rows += [(900, None, "a", 1, "x"), (901, "", "d", 1, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    result = mix(docs).select("row.doc_id", "row.source", "size", "target", "copies")
    for r in result.groupBy("source", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect():
        assert abs(r.taken - r.target) <= 0.02 * r.target + 3
    first, second = (sorted(map(tuple, r.select("doc_id", "copies").collect())) for r in (result, mix(docs.repartition(7)).select("row.doc_id", "copies")))
    assert first == second and max(c for _, c in first) <= 3
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(c for _, c in first)
    assert mixed_documents(docs.limit(0)).count() == 0


def test_long_documents_are_likelier_by_their_odds(spark):
    """Half of the words of one source are taken; documents have 10 or 90 words, so their odds differ threefold."""
    rows = [(i, "w " * (90 if i % 2 else 10), "a" if i < 6000 else "b", 1, "x") for i in range(6600)]
    taken = mix(spark.createDataFrame(rows, SCHEMA), weights=(1, 1)).filter("row.source = 'a'")
    share = {r.size: r.share for r in taken.groupBy("size").agg(F.avg((F.col("copies") % 2).cast("double")).alias("share")).collect()}
    assert all(0.1 < s < 0.9 for s in share.values())
    odds = {size: s / (1 - s) for size, s in share.items()}
    assert 2 < odds[90] / odds[10] < 4.5
