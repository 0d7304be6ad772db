"""Repair the structure of conversations with the cheapest edits, and audit what was wrong.

A repaired conversation is an optional system turn and then pairs of a user and an
assistant turn, or nothing.  A dynamic programme walks over the turns and keeps, for
each role that may come last, the cheapest edits so far.  Histories of edits share
their beginnings as linked nodes.  Equally cheap ones are compared where they
first differ, which ancestors at distances of powers of two and hashes of whole
histories find in a few steps.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, RENAME, INSERT, UNFINISHED = 4, 3, 3, 3
#: What came last: nothing, the system turn, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
SPACE, STOPS = " \t\n\v\f\r", (".", "!", "?")
#: Histories are cut back to what is still open after so many turns.
SETTLE = 256

EDITS = "conv_id long, place long, edit string, turn long, role string, text string, fault string, illegal boolean"
AUDIT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class Histories:
    """Strings of edits that share their beginnings; node 0 is the empty one."""

    def __init__(self):
        self.letter, self.depth, self.hash, self.up = [""], [0], [0], [()]

    def add(self, node: int, letter: str) -> int:
        """The history ``node`` and one more edit."""
        ancestors, k = [node], 0
        while k < len(self.up[ancestors[k]]):
            ancestors.append(self.up[ancestors[k]][k])
            k += 1
        self.letter.append(letter)
        self.depth.append(self.depth[node] + 1)
        self.hash.append((self.hash[node] * 1_000_003 + ord(letter)) % ((1 << 61) - 1))
        self.up.append(tuple(ancestors))
        return len(self.up) - 1

    def ancestor(self, node: int, depth: int) -> int:
        while self.depth[node] > depth:
            node = self.up[node][(self.depth[node] - depth).bit_length() - 1]
        return node

    def precedes(self, a: int, b: int) -> bool:
        """Whether history ``a`` comes before ``b`` in alphabetic order."""
        depth = min(self.depth[a], self.depth[b])
        x, y = self.ancestor(a, depth), self.ancestor(b, depth)
        for k in reversed(range(len(self.up[x]))):
            if k < len(self.up[x]) and self.hash[self.up[x][k]] != self.hash[self.up[y][k]]:
                x, y = self.up[x][k], self.up[y][k]
        first = None
        while x != y:  # equal hashes are not trusted: every edit down to the shared node is compared
            if self.letter[x] != self.letter[y]:
                first = x, y
            x, y = self.up[x][0], self.up[y][0]
        return self.depth[a] < self.depth[b] if first is None else self.letter[first[0]] < self.letter[first[1]]

    def edits(self, node: int, depth: int = 0) -> str:
        """The edits of a history after its first ``depth`` ones."""
        letters = []
        while self.depth[node] > depth:
            letters.append(self.letter[node])
            node = self.up[node][0]
        return "".join(reversed(letters))


class Programme:
    """The cheapest edits for the turns seen so far, per role that came last."""

    def __init__(self):
        self.histories, self.best = Histories(), {START: (0, 0)}

    def _offer(self, best: dict, last: int, cost: int, node: int, letter: str) -> None:
        held = best.get(last)
        if held is None or cost <= held[0]:
            new = self.histories.add(node, letter)
            if held is None or cost < held[0] or self.histories.precedes(new, held[1]):
                best[last] = cost, new

    def _insert(self) -> None:
        for last in (START, SYSTEM, ASSISTANT, USER):
            if last in self.best:
                cost, node = self.best[last]
                self._offer(self.best, ASSISTANT if last == USER else USER, cost + INSERT, node, "I")

    def turn(self, initial: str, fault: str | None) -> None:
        self._insert()
        best: dict[int, tuple[int, int]] = {}
        extra = UNFINISHED if fault == "truncated" else 0
        for last, (cost, node) in self.best.items():
            self._offer(best, last, cost + DELETE, node, "D")
            if fault in ("blank", "duplicate"):
                continue
            following = ASSISTANT if last == USER else USER
            if initial == "s" and last == START:
                self._offer(best, SYSTEM, cost + extra, node, "K")
            if initial == ("a" if last == USER else "u"):
                self._offer(best, following, cost + extra, node, "K")
            else:
                self._offer(best, following, cost + RENAME + extra, node, "R")
        self.best = best

    def settled(self) -> str:
        """The edits that all open histories begin with; they are forgotten here."""
        old, nodes = self.histories, {node for _, node in self.best.values()}
        depth = min(old.depth[n] for n in nodes)
        level = {old.ancestor(n, depth) for n in nodes}
        while len(level) > 1:
            depth, level = depth - 1, {old.up[n][0] for n in level}
        shared = level.pop()
        self.histories, moved = Histories(), {shared: 0}
        for node in nodes:
            path = []
            while node not in moved:
                path.append(node)
                node = old.up[node][0]
            for n in reversed(path):
                moved[n] = self.histories.add(moved[old.up[n][0]], old.letter[n])
        self.best = {last: (cost, moved[node]) for last, (cost, node) in self.best.items()}
        return old.edits(shared)

    def end(self) -> str:
        """The remaining edits of the cheapest repair."""
        self._insert()
        whole = [self.best[last] for last in (START, ASSISTANT) if last in self.best]
        cost, node = whole[0]
        for other, candidate in whole[1:]:
            if other < cost or other == cost and self.histories.precedes(candidate, node):
                cost, node = other, candidate
        return self.histories.edits(node)


def repair(turns: Iterable[tuple]) -> Iterator[tuple]:
    """Edits of one conversation, given as (turn, role, text) in order.

    Yields (edit, turn, role, text, fault, illegal): K keeps a turn, R gives it the
    role that is due, D deletes it and I inserts an empty one.  Role and text are
    those after the edit, null if deleted.
    """
    programme, waiting, seen = Programme(), deque(), set()
    last, before = START, None

    def apply(edits: str) -> Iterator[tuple]:
        nonlocal last
        for edit in edits:
            turn, role, text, fault, illegal = (None, None, "", None, None) if edit == "I" else waiting.popleft()
            if edit == "D":
                yield edit, turn, None, None, fault, illegal
                continue
            following = SYSTEM if edit == "K" and role[:1] == "s" else ASSISTANT if last == USER else USER
            role = role if edit == "K" else "assistant" if following == ASSISTANT else "user"
            last = following
            yield edit, turn, role, text, fault, illegal

    for n, (turn, role, text) in enumerate(turns, 1):
        role, text = role or "", text or ""
        shown = text.strip(SPACE)
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        fault = "blank" if not shown else "duplicate" if key in seen else None if shown.endswith(STOPS) else "truncated"
        seen.add(key)
        initial = role[:1]
        waiting.append((turn, role, text, fault, before is not None and before + initial not in ("su", "ua", "au")))
        before = initial
        programme.turn(initial, fault)
        if n % SETTLE == 0:
            yield from apply(programme.settled())
    yield from apply(programme.end())


def audit(edits: Iterable[tuple]) -> tuple:
    """Faults, cost, edits and digest of one repaired conversation, from what ``repair`` yields."""
    counts = {"blank": 0, "duplicate": 0, "truncated": 0}
    letters, illegal, cost, first, latest, distinct = [], 0, 0, None, None, 0
    digest, started = hashlib.sha256(), False
    for edit, turn, role, text, fault, breaks in edits:
        letters.append(edit)
        cost += {"K": 0, "R": RENAME, "D": DELETE, "I": INSERT}[edit] + UNFINISHED * (fault == "truncated" and edit != "D")
        illegal += bool(breaks)
        if fault:
            counts[fault] += 1
        if turn is not None:
            distinct += turn != latest
            first, latest = turn if first is None else first, turn
        if role is not None:
            digest.update(f"{chr(10) if started else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
            started = True
    gaps = latest - first + 1 - distinct if distinct else 0
    return gaps, *counts.values(), illegal, cost, "".join(letters), digest.hexdigest()


def _by_conversation(turns: DataFrame, ids: DataFrame | None, conv_id: str, turn: str, role: str, text: str, rows_of, schema: str) -> DataFrame:
    rows = turns.select(F.col(conv_id).cast("long").alias("conv_id"), F.lit(True).alias("real"),
                        F.col(turn).cast("long").alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    if ids is not None:
        rows = rows.unionByName(ids.select(F.col(conv_id).cast("long").alias("conv_id"), F.lit(False).alias("real")).distinct(), allowMissingColumns=True)
    kinds = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    arrow = pa.schema([pa.field(name, kinds[kind]) for name, kind in (f.split() for f in schema.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        made: list[tuple] = []
        for conv, group in groupby(flat, key=itemgetter(0)):
            for row in rows_of(repair(r[2:] for r in group if r[1])):
                made.append((conv, *row))
                if len(made) == 4096:
                    yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, r)) for r in made], arrow)
                    made = []
        if made:
            yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, r)) for r in made], arrow)

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "real", F.col("turn").asc_nulls_first(), "role", "text")
    return ordered.mapInArrow(run, schema)


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Every edit of every conversation in order, with the turn that it leaves.

    The repaired conversation is what has a role.  Turns are ordered by number, nulls
    first, then by role and text.  Null roles and texts count as empty.  A turn without a word
    is ``blank``, one whose role and text came before a ``duplicate``, and one that
    does not end in a full stop, exclamation or question mark ``truncated``.
    ``illegal`` marks a turn whose role may not follow the one before it.
    An empty table gives an empty result.
    """
    return _by_conversation(turns, None, conv_id, turn, role, text, lambda edits: ((place, *edit) for place, edit in enumerate(edits)), EDITS)


def audit_conversations(turns: DataFrame, ids: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn",
                        role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its faults, and the cost, edits and SHA-256 digest of its repair.

    ``gaps`` counts the numbers missing between the first and last turn.  ``ids`` may
    list conversations without turns, which have no faults.
    """
    return _by_conversation(turns, ids, conv_id, turn, role, text, lambda edits: [audit(edits)], AUDIT)
