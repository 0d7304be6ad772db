"""Deal documents to shards by vector bin packing, so that bytes, words and rows are balanced together."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarterline.llm.store import stored, word_count

MEASURES = ["bytes", "words", "rows"]
#: Bytes a row takes besides its text.
ROW_BYTES = 16
#: Groups placed in one task, on average.
BATCH = 4096
#: A group above this part of a shard is placed before all others, so there are at most 3 * FINEST such groups a shard.
FINEST = 8192


def place(sizes: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Shard of each group, largest first: where the dot product of its size and the residual capacity is highest.

    ``sizes`` has a row per group and ``room`` one per shard, both as shares of
    what a shard holds.  ``room`` is reduced in place, and may fall below zero.
    """
    shards = np.empty(len(sizes), np.int64)
    for i in np.argsort(-sizes.max(1), kind="stable"):
        best = shards[i] = int((room @ sizes[i]).argmax())
        room[best] -= sizes[i]
    return shards


def assign_shards(docs: DataFrame, shards: int = 40, doc_id: str = "doc_id", text: str = "text", batch: int = BATCH) -> DataFrame:
    """Shard and place within the shard of every document.

    Documents of equal text form a group and share a shard.  Only a group that one
    shard cannot hold is split by id, into parts of about a quarter shard.
    The large groups are placed first, then batches of all others, side by
    side, each filling an even share of what is left.

    Returns ``row`` (the input's columns), ``size`` (UTF-8 bytes of the text and 16
    more), ``text_crc32``, ``shard`` and ``slot``, which counts from 0 without gaps.  A null text counts as
    empty.  Repeated rows each get a slot.  An empty table gives an empty result.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    docs = docs.select(F.struct(*docs.columns).alias("row"), (F.octet_length(whole) + ROW_BYTES).cast("long").alias("size"),
                       F.crc32(whole.cast("binary")).alias("text_crc32"),
                       F.xxhash64(whole).alias("group"), F.xxhash64(doc_id, text).alias("draw"), word_count(F.col(text)).alias("words"))
    slim = stored(docs.select("size", "group", "draw", "words"), "sizes")
    sums = [F.sum("size").alias("bytes"), F.sum("words").alias("words"), F.count("*").alias("rows")]
    held = np.array(slim.agg(*sums).first(), dtype=float)  # nulls of an empty table become NaN
    held = np.where(held > 0, held, 1) / shards
    share = F.greatest(*(F.col(m) / float(h) for m, h in zip(MEASURES, held)))

    groups = slim.groupBy("group").agg(*sums)
    large = F.broadcast(groups.filter(share > 1).select("group", F.ceil(share * 4).alias("parts")))  # fewer than 3 a shard
    part = F.coalesce(F.pmod("draw", "parts"), F.lit(0)).alias("part")
    pieces = stored(slim.join(large, "group", "left").groupBy("group", part).agg(*sums), "groups")
    batches = max(1, round(pieces.count() / batch))

    limit = max(1 / FINEST, 1 / (4 * batches))
    first = pieces.filter(share > limit).toPandas().sort_values(["group", "part"], ignore_index=True)
    room = np.ones((shards, len(MEASURES)))
    first["shard"] = place(first[MEASURES].to_numpy(float) / held, room)

    def fill(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["group", "part"], ignore_index=True)
        sizes = group[MEASURES].to_numpy(float) / held
        left = np.maximum(room, 0)
        group["shard"] = place(sizes, left * (sizes.sum(0) / np.maximum(left.sum(0), 1e-12)))
        return group[["group", "part", "shard"]]

    columns = "group long, part long, shard long"
    rest = pieces.filter(share <= limit).groupBy(F.pmod(F.xxhash64("group"), F.lit(batches))).applyInPandas(fill, columns)
    placed = docs.sparkSession.createDataFrame(first[["group", "part", "shard"]].astype("int64"), columns).unionByName(rest)
    placed = stored(placed, "shards")

    rows = docs.drop("words").join(large, "group", "left").withColumn("part", part).join(placed, ["group", "part"])
    spans = max(1, round(slim.count() / shards / BATCH))
    span = F.pmod(F.shiftright("draw", 8), F.lit(spans)).alias("span")
    keys = slim.join(large, "group", "left").select("group", part, span).groupBy("group", "part", "span").count()
    before = Window.partitionBy("shard").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    offsets = keys.join(placed, ["group", "part"]).groupBy("shard", "span").agg(F.sum("count").alias("n")).select(
        "shard", "span", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    place_in_span = F.row_number().over(Window.partitionBy("shard", "span").orderBy("draw")) - 1
    return (rows.withColumn("span", span).withColumn("at", place_in_span).join(offsets, ["shard", "span"])
            .select("row", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), (F.col("before") + F.col("at")).alias("slot")))


def write_shards(docs: DataFrame, path: str, shards: int = 40, doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the documents as one folder per shard; ``slot`` numbers the rows of a shard in a fixed, mixed order."""
    assigned = assign_shards(docs, shards, doc_id, text)
    assigned.select("row", "slot", "shard").write.partitionBy("shard").parquet(path)
