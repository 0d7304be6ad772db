"""Score documents by prediction by partial matching, next to a unigram baseline.

The model predicts each byte from the five before it.  A byte that never
followed them costs an escape and is predicted from the last four instead, and so
on.  After an escape, the bytes that the longer context knows are excluded, since
they would not have needed one.  They are known to every shorter context too, so
an exclusion only takes the longer context's share off the shorter one's counts.

The model keeps every gram of the training texts.  Grams are dealt out over the
tasks by the context that they share, so that each task has whole contexts, and
their probabilities are stored.  Common ones are looked up in memory, all others by a join.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterline.llm.store import stored

#: Bytes of context.  A gram is a context with the byte after it, in the low bytes of a 64-bit number.
ORDER = 5
#: Grams of up to so many bytes are known to every task, longer ones only to the task that has their context.
SHARED = 3
#: Grams with at least this share of all bytes are looked up in memory.  There are five million of them at most.
COMMON = 1 / 5_000_000
#: Bytes of text that are counted or scored at once.
BLOCK = 1 << 22
#: Words with more than this share of all training tokens are looked up in memory.  There are a million of them at most.
FREQUENT = 1 / 1_000_000


def shortened(grams: np.ndarray, length: int) -> np.ndarray:
    """The last ``length`` bytes of each gram."""
    return grams & np.uint64((1 << 8 * length) - 1)


def grams_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The eight bytes up to each byte of the texts and to their ends, and the row at which each text starts.

    Zeros stand before and after a text.
    """
    data = b"".join(bytes(7) + t + b"\0" for t in texts)
    last_eight = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    sizes = np.array([len(t) + 1 for t in texts])
    real = np.ones(len(last_eight), bool)
    real[((sizes + 7).cumsum() - 7)[:-1, None] + np.arange(7)] = False
    return last_eight[real].astype(np.uint64), sizes.cumsum() - sizes


def in_blocks(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The texts in groups of about ``BLOCK`` bytes; a longer text is a group of its own."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > BLOCK:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


class Places:
    """Finds the rows of distinct numbers by open hashing, for many at once."""

    def __init__(self, keys: np.ndarray):
        self.bits = max(4, int(2 * len(keys)).bit_length())
        self.row = np.full(1 << self.bits, -1, np.int32)
        self.key = np.zeros(1 << self.bits, np.uint64)
        left, slot = np.arange(len(keys), dtype=np.int32), self._slot(keys)
        while len(left):
            free = self.row[slot] < 0
            self.row[slot[free]] = left[free]
            open_ = self.row[slot] != left
            left, slot = left[open_], (slot[open_] + 1) & ((1 << self.bits) - 1)
        used = self.row >= 0
        self.key[used] = keys[self.row[used]]

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, or -1."""
        slot = self._slot(keys)
        row = self.row[slot]
        other = np.flatnonzero((row >= 0) & (self.key[slot] != keys))
        while len(other):
            slot[other] = (slot[other] + 1) & ((1 << self.bits) - 1)
            row[other] = self.row[slot[other]]
            other = other[(row[other] >= 0) & (self.key[slot[other]] != keys[other])]
        return row


class Trie:
    """Byte contexts with the bytes that followed them.

    ``levels`` has the grams of every length from one byte on, and their counts.
    Whatever ends a gram of one length must end one of each shorter length.
    """

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]]):
        self.levels = []
        shorter = None
        for length, (grams, counts) in enumerate(levels, 1):
            order = np.argsort(grams)
            grams, counts = grams[order], counts[order].astype(np.float64)
            places = Places(grams)
            contexts, first = np.unique(grams >> np.uint64(8), return_index=True)
            add = lambda x: np.add.reduceat(x, first) if len(x) else x
            # What the context's bytes count after the next shorter context, to be excluded there.
            excluded = add(shorter[1][shorter[0].find(shortened(grams, length - 1))]) if length > 1 else np.zeros(len(contexts))
            self.levels.append((places, counts, Places(contexts), add(counts), add(np.ones(len(grams))), excluded))
            shorter = places, counts
        # The longest contexts exclude nothing, so what follows them has a fixed probability.
        places, counts, contexts, totals, distinct, _ = self.levels[-1]
        at = contexts.find(grams >> np.uint64(8))
        self.longest = np.append(np.log10(counts / (totals[at] + distinct[at])), 0.0)

    def log_chances(self, grams: np.ndarray) -> np.ndarray:
        """Log10 probability of each gram's last byte after the bytes before it.

        An escape is as likely as the context has distinct bytes that are not
        excluded (method C).  The probabilities of all bytes after a context add up to one.
        """
        row = self.levels[-1][0].find(shortened(grams, len(self.levels)))
        todo = np.flatnonzero(row < 0)
        result = self.longest[row]
        grams, less, fewer = grams[todo], np.zeros(len(todo)), np.zeros(len(todo))
        for length in range(len(self.levels), 0, -1):
            places, counts, contexts, totals, distinct, excluded = self.levels[length - 1]
            here = shortened(grams, length)
            context = contexts.find(here >> np.uint64(8))
            known = np.flatnonzero(context >= 0)
            row = np.full(len(grams), -1, np.int32)
            row[known] = places.find(here[known])
            at = context[known]
            escapes = distinct[at] - fewer[known]
            total = totals[at] - less[known] + escapes
            share = np.where(row[known] >= 0, counts[row[known]], escapes)
            # A context without new bytes has nothing to tell and is passed for free.
            result[todo[known]] += np.log10(np.where(total > 0, share, 1) / np.where(total > 0, total, 1))
            less[known], fewer[known] = excluded[at], distinct[at]
            left = row < 0
            grams, todo, less, fewer = grams[left], todo[left], less[left], fewer[left]
        result[todo] -= np.log10(256 - fewer)
        return result


def _lowered(text: str | None) -> bytes:
    return (text or "").encode().lower()


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts: dict[bool, list[bytes]] = {False: [], True: []}
        for text, held in zip(*batch.columns):
            texts[held.as_py()].append(_lowered(text.as_py()))
        for held, group in ((h, g) for h, t in texts.items() for g in in_blocks(t)):
            grams, seen = np.unique(shortened(grams_of(group)[0], ORDER + 1), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams.astype(np.int64)), pa.array(seen), pa.array(seen * (not held))], names=["gram", "seen", "n"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in in_blocks([_lowered(t.as_py()) for t in batch.column(0)]):
            counts = Counter(chain.from_iterable(map(bytes.split, texts)))
            yield pa.RecordBatch.from_arrays([pa.array([w.decode() for w in counts], pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])


def count_grams(texts: DataFrame) -> DataFrame:
    """Every gram of the texts, how often it was seen, and how often (n) in those that are not held out.

    The columns are the text and whether it is held out.
    """
    return texts.mapInArrow(_count_grams, "gram long, seen long, n long").groupBy("gram").agg(F.sum("seen").alias("seen"), F.sum("n").alias("n"))


def _totals(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(grams, return_inverse=True)
    return distinct, np.bincount(at, counts, len(distinct))


def gram_chances(counts: DataFrame) -> DataFrame:
    """Log10 probability of each gram's last byte after the bytes before it, for the rows of ``count_grams``.

    The model learns from all grams with a count, and the others are predicted from it.
    """
    short = F.col("gram").bitwiseAND(F.lit((1 << 8 * SHARED) - 1))
    rows = counts.filter("n > 0").groupBy(short.alias("gram")).agg(F.sum("n").alias("n")).toArrow()
    grams, n = rows["gram"].to_numpy().astype(np.uint64), rows["n"].to_numpy()
    shared = counts.sparkSession.sparkContext.broadcast([_totals(shortened(grams, length), n) for length in range(1, SHARED + 1)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = [[c.to_numpy() for c in batch.columns] for batch in batches]
        if not part:
            return
        grams, seen, n = map(np.concatenate, zip(*part))
        grams, known = grams.astype(np.uint64), n > 0
        longer = [_totals(shortened(grams[known], length), n[known]) for length in range(SHARED + 1, ORDER + 2)]
        trie = Trie(shared.value + longer)
        for at in range(0, len(grams), BLOCK // 8):
            some = slice(at, at + BLOCK // 8)
            yield pa.RecordBatch.from_arrays([pa.array(grams[some].astype(np.int64)), pa.array(seen[some]), pa.array(trie.log_chances(grams[some]))], names=["gram", "seen", "chance"])

    context = F.shiftright("gram", 8).bitwiseAND(F.lit((1 << 8 * SHARED) - 1))
    return counts.select("gram", "seen", "n").repartition(context).mapInArrow(run, "gram long, seen long, chance double")


def held_out(doc_id: Column) -> Column:
    """One document in five, by the checksum of its id; rows without an id are never held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 1, F.lit(False))


def score_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every whole text under both models.

    Both learn from the documents that are not held out.  The baseline takes the
    words and the end of a text as independent, with half a count added to each
    known word and to the unknown ones together.  A null text counts as empty,
    and repeated rows stay repeated.  Without training documents every symbol and
    token is equally likely.

    Returns the id, held_out, n_tokens, n_known, train_tokens, base_score and score.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"), held_out(F.col(doc_id)).alias("held_out"))
    training = rows.filter(~F.col("held_out"))
    vocabulary = stored(training.select("text").mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")), "vocabulary")
    ends = training.count()
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = total + ends, distinct + (ends > 0)
    cost = lambda n: math.log10((n + 0.5) / (total + 0.5 * (distinct + 1)))
    frequent = {w.encode(): cost(n) for w, n in vocabulary.filter(F.col("n") > total * FREQUENT).collect()}

    chances = stored(gram_chances(stored(count_grams(rows.select("text", "held_out")), "grams")), "gram-chances")
    least = (chances.agg(F.sum("seen")).first()[0] or 0) * COMMON
    common = chances.filter(F.col("seen") >= least).select("gram", "chance").toArrow()
    model = docs.sparkSession.sparkContext.broadcast((frequent, Places(common["gram"].to_numpy().astype(np.uint64)), np.append(common["chance"].to_numpy(), 0.0)))
    end_cost = cost(ends)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, places, log_chances = model.value
        for batch in batches:
            texts = [_lowered(t.as_py()) for t in batch.column(1)]
            scores: list[float] = []
            others, ends_at = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
            for group in in_blocks(texts):
                grams, starts = grams_of(group)
                grams = shortened(grams, ORDER + 1)
                place = places.find(grams)
                scores += np.add.reduceat(log_chances[place], starts).tolist()
                other = np.flatnonzero(place < 0)
                others.append(grams[other])
                ends_at.append(ends_at[-1][-1] + np.searchsorted(other, np.append(starts[1:], len(grams))))
            rare_grams = pa.ListArray.from_arrays(pa.array(np.concatenate(ends_at), pa.int32()), pa.array(np.concatenate(others).astype(np.int64)))
            found: list[tuple] = []
            for text_, score in zip(texts, scores):
                tokens = text_.split()
                costs = list(map(known.get, tokens))
                rare = [w.decode() for w, c in zip(tokens, costs) if c is None]
                found.append((len(tokens) + 1, len(tokens) - len(rare), math.fsum(c for c in costs if c is not None) + end_cost, score, rare))
            types = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.string()))
            columns = [pa.array(c, kind) for c, kind in zip(zip(*found) if found else [()] * 5, types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *columns, rare_grams], names=["id", "held_out", "n_tokens", "n_known", "known_score", "common_score", "rare", "rare_grams"])

    kind = docs.schema[doc_id].dataType.simpleString()
    scored = stored(rows.select("id", "text", "held_out").mapInArrow(
        run, f"id {kind}, held_out boolean, n_tokens long, n_known long, known_score double, common_score double, rare array<string>, rare_grams array<long>"), "scored")
    scored = scored.withColumn("row", F.monotonically_increasing_id())
    chance = (F.coalesce("n", F.lit(0)) + 0.5) / F.lit(total + 0.5 * (distinct + 1))
    words = scored.select("row", F.explode("rare").alias("word")).join(vocabulary, "word", "left").select(
        "row", F.log10(chance).alias("base"), F.col("n").isNotNull().cast("long").alias("known"), F.lit(0.0).alias("chance"))
    grams = scored.select("row", F.explode("rare_grams").alias("gram")).join(chances.filter(F.col("seen") < least), "gram").select(
        "row", F.lit(0.0), F.lit(0).cast("long"), "chance")
    rare = words.union(grams).groupBy("row").agg(F.sum("base").alias("rare_base"), F.sum("known").alias("rare_known"), F.sum("chance").alias("rare_score"))
    return scored.drop("rare", "rare_grams").join(rare, "row", "left").select(
        F.col("id").alias(doc_id), "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0)) + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("known_score") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"))
