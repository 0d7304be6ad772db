"""Prefix trie of conversations: every distinct opening of turns and who shares it.

Conversations are sorted by the digests of their turns, so those that share an
opening stand side by side.  A sorted block is joined with union-find over the
depths to which neighbours agree, deepest first: every join makes or widens a
branching node.  Openings of a block's first and last conversation may go on in
the blocks beside it, so the block is contracted to these two, with what hangs
off them summed up, and blocks are merged in the same way until one is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, repeat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterline.llm.store import stored

#: Hex digits of a turn's digest.
WIDTH = 32
#: A block is merged when it holds so many turns, and so many blocks meet in one task of the next pass.
BLOCK, FAN_IN = 200_000, 256
#: Ids of equal conversations are joined in spans of so many numbers.
ID_SPAN = 1 << 16
NO_ENDS = hashlib.sha256().hexdigest()

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
SUMS = "depth long, n long, first long, children long, leaves long, saved long, ends string, late boolean"
OPEN = f"piece long, opening string, sizes array<long>, sums array<struct<{SUMS.replace(' ', ':').replace(',:', ',')}>>"


class Sums:
    """What is known of a node: members, children and totals of the children's subtrees."""

    __slots__ = ("n", "first", "children", "leaves", "saved", "ends", "late", "rows")

    def __init__(self, n=0, first=None, children=0, leaves=0, saved=0, ends=None, late=False):
        self.n, self.first, self.children, self.leaves, self.saved = n, first, children, leaves, saved
        self.ends, self.late, self.rows = ends, late, []

    def add(self, other: Sums) -> None:
        self.n += other.n
        self.first = other.first if self.first is None else self.first if other.first is None else min(self.first, other.first)
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved
        self.ends = self.ends or other.ends
        self.late = self.late or other.late
        if len(self.rows) < len(other.rows):
            self.rows, other.rows = other.rows, self.rows
        self.rows += other.rows


def _merge_sums(into: dict[int, Sums], other: dict[int, Sums]) -> None:
    for depth, sums in other.items():
        if depth in into:
            into[depth].add(sums)
        else:
            into[depth] = sums


def shared_turns(a: str, b: str) -> int:
    """How many turns two conversations have in common from the start."""
    low, high = 0, min(len(a), len(b)) // WIDTH
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * WIDTH:middle * WIDTH] == b[low * WIDTH:middle * WIDTH]:
            low = middle
        else:
            high = middle - 1
    return low


def opening_key(opening: str, depth: int) -> str:
    return hashlib.md5(opening[:depth * WIDTH].encode()).hexdigest()


class Block:
    """Joins sorted conversations, each given as (opening, sizes, sums by depth), and keeps finished nodes as rows."""

    def __init__(self):
        self.rows: list[list] = []

    def finish(self, item: tuple, sums: dict[int, Sums], depth: int) -> Sums:
        """Write the node at ``depth``, whose members are all known, and return what it adds to its parent."""
        opening, sizes, _ = item
        node = sums.pop(depth)
        leaves = node.leaves or 1
        saved = node.saved + (node.n - 1) * (sizes[depth - 1] if depth else 0)
        for row in node.rows:
            self.rows[row][2] = node.first
        up = Sums(node.n, node.first, 1, leaves, saved)
        up.rows.append(len(self.rows))
        key = opening_key(opening, depth) if node.late else None
        self.rows.append([node.first, depth, None, node.n, node.children, leaves, saved, node.ends or NO_ENDS, key, None])
        return up

    def climb(self, item: tuple, sums: dict[int, Sums], depth: int) -> None:
        """Finish the nodes of a component from its deepest one up to the one below ``depth``."""
        for at in range(max(sums), depth, -1):
            _merge_sums(sums, {at - 1: self.finish(item, sums, at)})

    def join(self, items: list[tuple], last: bool) -> list[tuple]:
        """Merge neighbours in descending depth; returns the contracted block, or nothing if it is the ``last``."""
        shared = [shared_turns(a[0], b[0]) for a, b in zip(items, items[1:])]
        group, sums = list(range(len(items))), [item[2] for item in items]
        right, rest = len(items) - 1, {}  # component of the last conversation, and what only that one holds

        def find(i: int) -> int:
            while group[i] != i:
                group[i] = i = group[group[i]]
            return i

        for i in sorted(range(len(shared)), key=shared.__getitem__, reverse=True):
            depth, a, b = shared[i], find(i), find(i + 1)
            if last or a != 0:
                self.climb(items[a], sums[a], depth)
            if last or b != right:
                self.climb(items[b], sums[b], depth)
            elif a == 0:
                rest = {d: s for d, s in sums[b].items() if d > depth}
                sums[b] = {d: s for d, s in sums[b].items() if d <= depth}
            _merge_sums(sums[a], sums[b])
            group[b], sums[b] = a, {}
            right = a if b == right else right
        if last:
            self.climb(items[0], sums[0], 0)
            self.finish(items[0], sums[0], 0)
            return []
        left = [(*items[0][:2], sums[0])] + ([(*items[-1][:2], rest)] if len(items) > 1 else [])
        for opening, _, held in left:
            for depth, node in held.items():
                for row in node.rows:
                    self.rows[row][9] = opening_key(opening, depth)
                node.late, node.rows = node.late or bool(node.rows), []
        return left


def contract(items: Iterable[tuple], last: bool, block: int = BLOCK) -> Iterator[tuple[list[list], list[tuple]]]:
    """Merge a sorted stream of conversations block by block.

    Yields finished nodes, and at the end the one or two openings that are left.
    """
    held, turns = [], 0
    for item in items:
        held.append(item)
        turns += 1 + len(item[1])
        if turns > block and len(held) > 2:
            merged = Block()
            held = merged.join(held, False)
            turns = 0
            yield merged.rows, []
    if held:
        merged = Block()
        left = merged.join(held, last)
        yield merged.rows, left


def _batches(piece: int, merged: Iterator[tuple[list[list], list[tuple]]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for rows, left in merged:
        rows += [[None] * 10 + [piece, opening, sizes, [
            (d, s.n, s.first, s.children, s.leaves, s.saved, s.ends, s.late) for d, s in held.items()]] for opening, sizes, held in left]
        for start in range(0, len(rows), 10_000):
            columns = list(zip(*(row + [None] * (14 - len(row)) for row in rows[start:start + 10_000])))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _arrow_schema() -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    fields = [tuple(f.split()) for f in f"{NODE}, key string, parent_key string, piece long, opening string".split(", ")]
    sums = pa.struct([pa.field(n, kinds[k]) for n, k in (f.split() for f in SUMS.split(", "))])
    return pa.schema([pa.field(n, kinds[k]) for n, k in fields] + [pa.field("sizes", pa.list_(pa.int64())), pa.field("sums", pa.list_(sums))])


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """One item per distinct conversation, from rows sorted by opening and span of ids."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for (piece, opening), spans in groupby(rows, key=lambda row: row[:2]):
        ends, n, first = hashlib.sha256(), 0, None
        for _, _, sizes, count, lowest, ids in spans:
            ends.update(((b"," if n else b"") + ids.encode()))
            first = lowest if first is None else first
            n += count
        yield piece, (opening, sizes, {len(sizes): Sums(n, first, ends=ends.hexdigest())})


def _openings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for piece, opening, sizes, sums in zip(*(c.to_pylist() for c in batch.columns)):
            yield piece, (opening, sizes, {s.pop("depth"): Sums(**s) for s in sums})


def _merge(rows: DataFrame, read, last: bool, block: int) -> DataFrame:
    schema = _arrow_schema()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, items in groupby(read(batches), key=lambda row: row[0]):
            yield from _batches(piece, contract((item for _, item in items), last, block), schema)

    return rows.mapInArrow(run, f"{NODE}, key string, parent_key string, {OPEN}")


def conversation_trie(turns: DataFrame, ids: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn",
                      role: str = "role", text: str = "text", block: int = BLOCK, fan_in: int = FAN_IN) -> DataFrame:
    """One row per distinct opening of the conversations, from the empty one on.

    ``turns`` has one row per turn; nulls of ``turn`` come first, ties are ordered by
    content, and a null role or text counts as empty.  ``ids`` may list further
    conversations, which have no turns.  Ids are whole numbers.  Returns
    ``conv_id`` (smallest member, a conversation that starts with the opening),
    ``depth`` in turns, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (bytes of text that storing each node once saves in the
    subtree) and ``ends_sha256`` (of the ascending ids that end here).  Without
    conversations there are no rows.

    Texts stay where they are: 32 digits per turn travel, and one task holds those of
    a whole conversation.  Equal conversations are counted before they meet.
    """
    speaker, said = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    digest = F.md5(F.concat(F.length(speaker).cast("string"), F.lit(":"), speaker, said))
    slim = turns.select(F.col(conv_id).cast("long").alias("id"), F.struct(
        F.col(turn).alias("at"), digest.alias("digest"), F.octet_length(said).cast("long").alias("size")).alias("turn"))
    if ids is not None:
        slim = slim.unionByName(ids.select(F.col(conv_id).cast("long").alias("id")).distinct(), allowMissingColumns=True)
    whole = slim.groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "id", F.array_join("turns.digest", "").alias("opening"), F.col("turns.size").alias("sizes"))
    spans = whole.groupBy("opening", F.floor(F.col("id") / ID_SPAN).alias("span")).agg(
        F.first("sizes").alias("sizes"), F.count("*").alias("n"), F.min("id").alias("first"),
        F.array_join(F.sort_array(F.collect_list("id")), ",").alias("ids"))
    ordered = stored(spans, "conversations").repartitionByRange("opening").sortWithinPartitions("opening", "span")
    ordered = ordered.select(F.spark_partition_id().cast("long").alias("piece"), "opening", "sizes", "n", "first", "ids")

    passes = [stored(_merge(ordered, _sequences, False, block), "trie")]
    while True:
        left = passes[-1].filter("piece is not null")
        top = left.agg(F.max("piece")).first()[0]
        if top is None:
            break
        left = left.select(F.floor(F.col("piece") / fan_in).alias("piece"), "opening", "sizes", "sums")
        left = left.repartition("piece").sortWithinPartitions("piece", "opening")
        passes.append(stored(_merge(left, _openings, top < fan_in, block), "trie"))

    nodes = passes[0]
    for later in passes[1:]:
        nodes = nodes.unionByName(later)
    nodes = nodes.filter("piece is null").drop("piece", "opening", "sizes", "sums")
    names = [f.split()[0] for f in NODE.split(", ")]
    late = nodes.filter("key is not null").select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    waiting = nodes.filter("parent_key is not null").join(late, "parent_key").withColumn("parent_conv_id", F.col("_parent"))
    return nodes.filter("parent_key is null").select(*names).unionByName(waiting.select(*names))
