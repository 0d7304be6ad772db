"""The prefix trie against a plain one that lists the members of every opening.  All turns are made up."""

import hashlib
import random

import pytest
from pyspark.sql import Row

from quarterline.llm.conversation_trie import conversation_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations: dict[int, list[tuple]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = sum(not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                     sum(len(n) == len(node) + 1 for n in below), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def random_conversations(seed: int, n: int) -> dict[int, list[tuple]]:
    draw = random.Random(seed)
    return {conv * 40_000: [(draw.choice(["user", "assistant"]), draw.choice(["", "yes", "né"])) for _ in range(draw.choice([0, 1, 2, 3, 3, 9]))]
            for conv in range(n)}


@pytest.mark.parametrize("seed,n,block,fan_in", [(1, 60, 200_000, 256), (2, 60, 5, 2), (3, 1, 5, 2), (4, 90, 1, 3)])
def test_equals_plain_trie(spark, seed, n, block, fan_in):
    made = random_conversations(seed, n)
    made[7] = [("user", "yes")] * 30  # a long one
    made.update({100 + i: [("user", "yes"), ("assistant", "né")] for i in range(20)})  # copies
    turns = [Row(conv_id=c, turn=i, role=r, text=t, id="extra") for c, ts in made.items() for i, (r, t) in enumerate(ts)]
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    trie = conversation_trie(spark.createDataFrame(turns).repartition(5), ids, block=block, fan_in=fan_in)
    assert trie.columns == COLUMNS
    assert sorted(map(tuple, trie.collect()), key=str) == plain_trie(made)


def test_nulls_ties_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, None, None, "b"), (1, 0, "user", None), (2, None, "", "b"), (2, 5, "user", ""),
                                   (3, 1, "user", "x"), (3, 1, "user", "x")], "conv_id long, turn long, role string, text string")
    made = {1: [("", "b"), ("user", "")], 2: [("", "b"), ("user", "")], 3: [("user", "x")] * 2}
    assert sorted(map(tuple, conversation_trie(turns).collect()), key=str) == plain_trie(made)
    assert conversation_trie(turns.limit(0)).collect() == []
