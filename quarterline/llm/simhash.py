"""Near-duplicate documents by SimHash fingerprints and Golay-code fuzzy hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarterline.llm import golay
from quarterline.llm.components import components
from quarterline.llm.store import growing, stored

HASH_SEED = 42
BLOCK = 65536


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number.

    A-Z are lower-cased and words split at ASCII white space.  A text with fewer
    words than a shingle counts as one shingle; no words give 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    parts = map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle)))) if n > 1 or len(words) == shingle else iter([b" ".join(words)])
    hashes = map(xxhash.xxh64_intdigest, parts, repeat(HASH_SEED))
    ones = np.zeros(64, np.int64)
    for start in range(0, n, BLOCK):
        block = np.fromiter(islice(hashes, BLOCK), np.uint64, min(BLOCK, n - start))
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.int64)[0])


def _keys(probe: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False)
            for start in range(0, len(prints), 4096):
                row, key = golay.keys(prints[start:start + 4096], probe)
                yield pa.RecordBatch.from_arrays([pa.array(key), *(c.take(pa.array(row + start)) for c in batch.columns)],
                                                 ["key", *batch.schema.names])
    return run


def _linked(prints: DataFrame) -> DataFrame:
    """Components of distinct fingerprints that differ in three bits or fewer, as ``print``, ``root``.

    First each fingerprint is compared with the one before it under every key.
    That joins up dense groups with a few links per fingerprint.  The full
    comparison then only looks for links between different groups, so a group of
    near copies never produces all its pairs.
    """
    differ = F.bit_count(F.col("print").bitwiseXOR(F.col("other")))
    before = Window.partitionBy("key").orderBy("print")
    index = prints.select("print").mapInArrow(_keys(False), "key long, print long")
    chained = components(index.withColumn("other", F.lag("print").over(before)).filter(differ <= 3).select("print", "other"))
    groups = stored(prints.select("print").join(growing(chained.withColumnRenamed("node", "print")), "print", "left")
                    .select("print", F.coalesce("root", "print").alias("root")), "groups")
    row = "key long, print long, root long"
    left = groups.mapInArrow(_keys(False), row)
    right = groups.mapInArrow(_keys(True), row).toDF("key", "other", "other_root")
    crossing = left.join(growing(right), "key").filter((F.col("root") != F.col("other_root")) & (differ <= 3))
    merged = components(crossing.select("root", "other_root")).toDF("root", "top")
    return groups.join(growing(merged), "root", "left").select("print", F.coalesce("top", "root").alias("root"))


def _grouped(docs: DataFrame, doc_id: str, text: str, shingle: int) -> DataFrame:
    """Id, text hash, fingerprint (``print``), group (``root``) and ``component_id`` of every row."""
    simhash = F.pandas_udf(lambda texts: pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64"), "long")
    marked = stored(docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"), simhash(F.col(text)).alias("print")), "fingerprints")
    prints = stored(marked.groupBy("print").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    linked = stored(prints.join(growing(_linked(prints)), "print"), "linked")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(growing(linked.join(growing(smallest), "root").select("print", "root", "component_id")), "print")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """Fingerprint every document and group those linked by three differing bits or fewer.

    Returns one row per input row: the id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over links.  Null and empty texts
    have fingerprint zero and are linked like any other; rows without an id are
    grouped too but never name a group.  Repeated rows stay repeated.
    """
    return _grouped(docs, doc_id, text, shingle).select(
        F.col("id").alias(doc_id), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group, once.

    Rows that share an id but belong to different groups do not displace each
    other.  Rows without an id cannot be told apart and are all kept.
    """
    groups = _grouped(docs, doc_id, text, shingle).filter(F.col("id") == F.col("component_id"))
    kept = groups.groupBy("root", "id").agg(F.min("text_hash").alias("text_hash")).select("id", "text_hash")
    without = docs.filter(F.col(doc_id).isNull())
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"))
    chosen = rows.join(growing(kept), ["id", "text_hash"], "left_semi").dropDuplicates(["id", "text_hash"])
    return chosen.select("row.*").unionByName(without)
