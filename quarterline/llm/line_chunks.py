"""Removal of passages that the corpus repeats, found by digests of neighbouring lines."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterline.llm.store import stored

#: The words that make a line a passage of its own.
LONG_LINE = 50
#: Repeated passages of fewer words stay, such as the closing lines of two functions.
LEAST_WORDS = 40


def passages(lines: list[str]) -> list[tuple[int, int]]:
    """First line and end of every passage that is looked up in the corpus.

    These are each line with the next one, blank lines between them included, and
    each line of ``LONG_LINE`` words or more alone.  Nothing around a passage has
    a say in it, and a longer repeated passage is covered by its pairs of lines.
    """
    full = [i for i, line in enumerate(lines) if line and not line.isspace()]
    alone = [(i, i + 1) for i in full if len(lines[i]) >= 2 * LONG_LINE - 1 and len(lines[i].split()) >= LONG_LINE]
    return sorted([*((a, b + 1) for a, b in zip(full, full[1:])), *alone])


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where passages stand, with the blank lines after them, and their number ``at`` in the text."""
    for batch in batches:
        rows: dict[str, list] = {name: [] for name in ("id", "text_hash", "passage", "first", "last", "at")}
        for doc, text_hash, text in zip(*(c.to_pylist() for c in batch.columns)):
            lines = (text or "").split("\n")
            blank_to, after, number, at = [0] * len(lines), len(lines), 0, {}
            for i in range(len(lines) - 1, -1, -1):
                blank_to[i] = after
                if lines[i] and not lines[i].isspace():
                    after, number, at[i] = i, number + 1, -number
            for first, end in passages(lines):
                digest = blake2b("\n".join(lines[first:end]).encode(), digest_size=16).digest()
                for name, value in zip(rows, (doc, text_hash, digest, 0 if first == after else first, blank_to[end - 1], at[first] + number)):
                    rows[name].append(value)
        types = (pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int32(), pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(rows.values(), types)], names=list(rows))


def cut(text: str, marks: list[dict]) -> str:
    """The text without its repeated passages, each grown as far as it goes on like the first copy.

    A mark is a repeated pair of lines (or long line) from ``first`` to before ``last``.  Its
    first copy is in document ``keeper``, ``shift`` lines further on; without a keeper the
    pair is a first copy itself.  Neighbouring marks with the same keeper and shift are one passage.
    """
    lines = text.split("\n")
    gone = np.zeros(len(lines), bool)

    def close(first: int, last: int) -> None:
        if sum(len(line.split()) for line in lines[first:last]) >= LEAST_WORDS:
            gone[first:last] = True

    grown = None
    for m in sorted((m for m in marks if m["keeper"] is not None), key=lambda m: (m["keeper"], m["shift"], m["first"], m["last"])):
        if grown and grown[:2] == [m["keeper"], m["shift"]] and m["first"] < grown[3]:
            grown[3] = max(grown[3], m["last"])
            continue
        if grown:
            close(*grown[2:])
        grown = [m["keeper"], m["shift"], m["first"], m["last"]]
    if grown:
        close(*grown[2:])
    for m in marks:
        if m["keeper"] is None:
            gone[m["first"]:m["last"]] = False
    return "\n".join(line for line, out in zip(lines, gone) if not out)


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut out passages that an earlier document, or the document itself, already has.

    A passage has at least ``LEAST_WORDS`` words, in two lines or more or in one of
    ``LONG_LINE`` words.  It is found by its pairs of neighbouring lines, and goes on as
    long as the first copy of each pair stands in the same place of the same document.
    The first copy, in the document with the smallest id and at its first place
    there, stays whole: its lines are not cut even where an earlier
    document has some of them.  Equal lines are those with equal 128-bit BLAKE2 digests of their
    bytes.  Returns the input's rows and columns with the shorter text; a document
    that consists of repeated passages is left with an empty one, and null texts
    stay null.  Rows that repeat an id count as the same document, and rows
    without an id come last and do not displace each other.
    """
    no_id = F.lit(2**63 - 1)
    rows = docs.select(F.struct(*docs.columns).alias("_row"), F.coalesce(F.col(doc_id).cast("long"), no_id).alias("_id"),
                       F.xxhash64(text).alias("_hash"), F.col(text).alias("_text"))
    places = stored(rows.select("_id", "_hash", "_text").mapInArrow(
        _places, "id long, text_hash long, passage binary, first int, last int, at int"), "passages")
    repeated = places.groupBy("passage").agg(F.count("*").alias("n"), F.min(F.struct("id", "text_hash", "at")).alias("kept")).filter("n > 1")
    surplus = (F.col("id") != F.col("kept.id")) | ((F.col("text_hash") == F.col("kept.text_hash")) & (F.col("at") != F.col("kept.at")))
    mark = F.struct("first", "last", F.when(surplus, F.col("kept.id")).alias("keeper"), (F.col("kept.at") - F.col("at")).alias("shift"))
    marks = (places.join(stored(repeated.select("passage", "kept"), "repeated-passages"), "passage")
             .groupBy(F.col("id").alias("_id"), F.col("text_hash").alias("_hash")).agg(F.collect_list(mark).alias("_marks"))
             .filter(F.exists("_marks", lambda m: m["keeper"].isNotNull())))
    joined = rows.join(marks, ["_id", "_hash"], "left")

    def shorten(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else cut(t, m) for t, m in zip(texts, found)], dtype=object)

    # Texts without cuts need not leave the JVM.
    shorter = F.pandas_udf(shorten, "string")(F.when(F.col("_marks").isNotNull(), F.col("_text")), F.col("_marks"))
    joined = joined.withColumn("_left", F.coalesce(shorter, F.col("_text")))
    return joined.select(*(F.col("_left").alias(text) if c == text else F.col("_row")[c].alias(c) for c in docs.columns))
