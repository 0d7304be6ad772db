"""Pack tokenised documents into training sequences by vector bin packing."""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterline.llm.store import stored

#: How the byte-level vocabulary splits text before merging.  The look-ahead only matters where two white-space
#: characters meet, and texts without such a place are split faster without it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
SPLIT_SPACES = SPLIT.removesuffix(r"|\s+") + r"|\s+(?!\S)|\s+"
TWO_SPACES = re.compile(r"\s\s")
END, END_MARK = 1, "<|endoftext|>"
#: Examples that are packed together, on average; short ones are so many more that they fill this number of sequences.
SHARD, LEAST_SEQUENCES = 1024, 16


@lru_cache(maxsize=1)
def tokenizer(rank_file: str | None) -> Callable[[str], bytes]:
    """Byte-level BPE of a text, as little-endian 32-bit ids.

    ``rank_file`` lists the vocabulary in merge order, and defaults to the
    50k-token one in the folder that TOKENIZER_DIR names.  The end-of-text mark, if
    a text spells it out, is the one id that follows the vocabulary.
    """
    import tiktoken

    with open(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    plain, spaced = (tiktoken.Encoding("byte_bpe", pat_str=p, mergeable_ranks=ranks, special_tokens={END_MARK: len(ranks)}) for p in (SPLIT, SPLIT_SPACES))

    def encode(text: str) -> bytes:
        if END_MARK in text:
            ids = spaced.encode(text, allowed_special="all")
        else:
            ids = (spaced if TWO_SPACES.search(text) else plain).encode_ordinary(text)
        return np.asarray(ids, "<u4").tobytes()

    return encode


def cut_into_examples(docs: DataFrame, most_tokens: int, most_loss_tokens: int, rank_file: str | None, doc_id: str, text: str) -> DataFrame:
    """Tokenise documents, end each with id 1 and cut it into the longest pieces that keep both limits.

    The first id of a document bears no loss, so its first piece may have one more.
    Returns doc_id, start, length, ids_crc32 and doc_tokens per piece.  ``rank_file``
    is looked up on the machine that runs the task.
    """
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    if min(most_tokens, most_loss_tokens) < 1:
        raise ValueError("a sequence must hold a token that bears loss")
    first, later = min(most_tokens, most_loss_tokens + 1), min(most_tokens, most_loss_tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(rank_file)
        for batch in batches:
            rows: list[tuple] = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = encode(text.as_py() or "") + END.to_bytes(4, "little")
                n = len(data) // 4
                cuts = [0, *range(first, n, later), n]
                rows += [(doc, at, end - at, zlib.crc32(data[4 * at:4 * end]), n) for at, end in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 5, names=names)

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, ", ".join(f"{n} long" for n in names))


def pack_vectors(demands: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bin of each example and its place in the bin, for examples with several demands each.

    Fills one bin at a time.  Of the examples that fit, the next is the one whose
    demands point most along what the bin has left: the largest dot product of
    the two, both as shares of the limits.  An example that reaches a limit has a
    bin of its own; one above a limit fits none and raises an error.
    """
    if (demands > limits).any():
        raise ValueError("an example exceeds a limit")
    bins, places = np.zeros(len(demands), np.int64), np.zeros(len(demands), np.int64)
    full = (demands == limits).any(1)
    bins[full] = np.arange(full.sum())
    current = int(full.sum()) - 1
    order = np.flatnonzero(~full)
    left = demands[order]
    share = left / limits
    while len(order):
        current, room, place = current + 1, limits.copy(), 0
        open_ = np.ones(len(order), bool)
        while True:
            pull = np.where(open_ & (left <= room).all(1), share @ (room / limits), -1.0)
            k = int(pull.argmax())
            if pull[k] < 0:
                break
            bins[order[k]], places[order[k]] = current, place
            room, place, open_[k] = room - left[k], place + 1, False
        order, share, left = order[open_], share[open_], left[open_]
    return bins, places


def pack(examples: DataFrame, limits: dict[str, int]) -> DataFrame:
    """Give every example a ``sequence_id`` and its ``offset`` in tokens there.

    ``limits`` maps the columns that count against a sequence to what it can
    hold, tokens first.  Examples are dealt evenly to groups of about ``SHARD``
    (more, if they are short) by their place in the stored table, so neither their number nor equal rows
    overload a task, and each group fills sequences of its own.
    """
    rows = stored(examples, "examples")
    tokens, most = next(iter(limits)), np.array(list(limits.values()), np.int64)
    count, total = rows.agg(F.count("*"), F.sum(tokens)).first()
    shards = max(1, round(min(count / SHARD, (total or 0) / (LEAST_SEQUENCES * limits[tokens]))))

    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_place", ignore_index=True)
        bins, places = pack_vectors(group[list(limits)].to_numpy(np.int64), most)
        group = group.assign(sequence_id=key[0] * (1 << 32) + bins, _in=places).sort_values(["sequence_id", "_in"])
        group["offset"] = group.groupby("sequence_id")[tokens].cumsum() - group[tokens]
        return group.drop(columns=["_place", "_shard", "_in"])

    dealt = rows.withColumn("_place", F.monotonically_increasing_id()).withColumn("_shard", F.pmod(F.xxhash64("_place"), F.lit(shards)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return dealt.groupBy("_shard").applyInPandas(run, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, most_tokens: int = 2048, most_segments: int | None = None, most_loss_tokens: int | None = None,
                   rank_file: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack whole documents into sequences of ``most_tokens`` ids at most.

    Every id of a document and the end id after it lie in exactly one piece.  A
    piece counts its tokens, itself as one segment, and the tokens that bear
    loss: all but the first of a document, which nothing predicts.  A null or
    empty text is the end id alone.  Repeated rows are packed as often as they occur.
    Without ``most_loss_tokens``, all tokens of a sequence may bear loss, and without
    ``most_segments`` it may hold any number of pieces, so that short ones fill it.
    """
    most_loss_tokens = most_tokens if most_loss_tokens is None else most_loss_tokens
    pieces = cut_into_examples(docs, most_tokens, most_loss_tokens, rank_file, doc_id, text)
    pieces = pieces.withColumn("segments", F.lit(1).cast("long")).withColumn(
        "loss_tokens", F.col("length") - (F.col("start") == 0).cast("long"))
    return pack(pieces, {"length": most_tokens, "segments": most_segments or most_tokens, "loss_tokens": most_loss_tokens})
