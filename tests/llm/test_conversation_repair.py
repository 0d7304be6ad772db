"""Repairs against a search over all edits.  All turns are made up."""

import hashlib
import heapq
import random
import re
from itertools import product

import pytest

from quarterline.llm import conversation_repair as R

WHITE = " \t\n\v\f\r"


def faults(turns):
    seen, out = set(), []
    for role, text in turns:
        shown = text.strip(WHITE)
        out.append("blank" if not shown else "duplicate" if (role, text) in seen else "" if shown[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def by_listing_all(turns):
    """Cheapest edits of up to three turns among all with at most two inserted turns in a row."""
    inserts = ["", "u", "a", "ua", "au", "uu", "aa"]
    best = None
    for edits in product(*[["D"] + ([] if f in ("blank", "duplicate") else ["K", "u", "a"]) for f in faults(turns)]):
        cost = sum({"D": 4, "K": 0}.get(e, 3) + 3 * (e != "D" and f == "truncated") for e, f in zip(edits, faults(turns)))
        for gaps in product(inserts, repeat=len(turns) + 1):
            roles = gaps[0] + "".join(("" if e == "D" else r[:1] or "-" if e == "K" else e) + g for e, (r, _), g in zip(edits, turns, gaps[1:]))
            if re.fullmatch("(s?(ua)+)?", roles):
                audit = "I" * len(gaps[0]) + "".join((e if e in "DK" else "R") + "I" * len(g) for e, g in zip(edits, gaps[1:]))
                found = cost + 3 * sum(map(len, gaps)), audit
                best = found if best is None else min(best, found)
    return best


def by_search(turns):
    """Cheapest edits by Dijkstra's algorithm over whole strings of edits."""
    marks, heap, done = faults(turns), [(0, "", 0, "")], set()
    while True:
        cost, audit, i, last = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return cost, audit
        if (i, last) in done:
            continue
        done.add((i, last))
        due = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 3, audit + "I", i, due))
        if i < len(turns):
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, last))
            if marks[i] in ("", "truncated"):
                cost += 3 * bool(marks[i])
                role = turns[i][0][:1]
                heapq.heappush(heap, (cost + 3, audit + "R", i + 1, due))
                if role == due or role == "s" and last == "":
                    heapq.heappush(heap, (cost, audit + "K", i + 1, role))


def made_up(draw, n):
    return [(draw.choice(["user", "assistant", "user", "assistant", "system", "", "tool"]),
             draw.choice(["yes.", "no!", "a", "", " \n", "why?", f"{draw.random()}."])) for _ in range(n)]


def test_small_repairs_are_the_cheapest_of_all():
    draw = random.Random(5)
    for n in [0, 1, 2, 3] * 6:
        turns = made_up(draw, n)
        row = R.audit(R.repair([(i, *t) for i, t in enumerate(turns)]))
        assert (row[5], row[6]) == by_listing_all(turns) == by_search(turns)


@pytest.mark.parametrize("settle", [1, 7, 256])
def test_long_repairs_and_their_digest(monkeypatch, settle):
    monkeypatch.setattr(R, "SETTLE", settle)
    draw = random.Random(settle)
    for n in [5, 20, 60, 700]:
        turns = made_up(draw, n)
        edits = list(R.repair([(i, *t) for i, t in enumerate(turns)]))
        row = R.audit(edits)
        assert (row[5], row[6]) == by_search(turns)
        kept = [(r, t) for _, _, r, t, _, _ in edits if r is not None]
        assert re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in kept))
        assert row[7] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
        assert row[1:4] == tuple(map(faults(turns).count, ["blank", "duplicate", "truncated"]))


def test_colliding_hashes_do_not_change_the_order():
    histories = R.Histories()
    ends = {}
    for text in map("".join, product("DIK", repeat=4)):
        node = 0
        for letter in text:
            node = histories.add(node, letter)
        ends[text] = node
    histories.hash = [0] * len(histories.hash)
    for a, b in product(ends, repeat=2):
        assert histories.precedes(ends[a], ends[b]) == (a < b)


def test_tables_with_nulls_repeats_and_missing_conversations(spark):
    rows = [(1, 3, "user", "Hi."), (1, 7, "assistant", "Yes"), (1, 7, "assistant", "Yes"), (1, None, "system", "Be kind."),
            (2, None, None, None), (2, None, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("real", R.F.lit("extra"))
    ids = spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in R.audit_conversations(turns, ids).collect()}
    text = "system:Be kind.\nuser:Hi.\nassistant:Yes"
    assert got[1] == (3, 0, 1, 1, 1, 7, "KKKD", hashlib.sha256(text.encode()).hexdigest())
    assert got[2] == (0, 1, 0, 1, 1, 8, "DD", hashlib.sha256().hexdigest())
    assert got[9] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    edits = R.repair_conversations(turns).filter("conv_id = 1").orderBy("place").collect()
    assert [(e["edit"], e["turn"], e["role"]) for e in edits] == [("K", None, "system"), ("K", 3, "user"), ("K", 7, "assistant"), ("D", 7, None)]
    assert R.audit_conversations(turns.limit(0)).collect() == []
