"""Mix sources to target weights by Pareto order sampling."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarterline.llm.store import stored, word_count

#: Ranks are first summed in so many ranges per source; only one range per source is then put in order.
RANGES = 4096
#: Up to so many sources, their targets are sent to every task; above it, documents are joined with them by source.
FEW_SOURCES = 100_000
#: Documents that still fit are added so many times before the last, nearest choice.
PASSES = 3


def share_out(sizes: dict, weights: Sequence[float], most: float) -> dict:
    """Target size of every source; the targets add up to the size of all sources.

    Sources take the weights in turn, by code point with null last.  A target
    stops at ``most`` times its source; what lies above is shared by weight among
    the others until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    open_, left, target = {s for s in order if sizes[s]}, float(sum(sizes.values())), dict.fromkeys(order, 0.0)
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total >= most * sizes[s]}
        for s in full or open_:
            target[s] = float(most * sizes[s]) if full else left * weight[s] / total
        left -= sum(target[s] for s in full)
        open_ = open_ - full if full else set()
    return target


def _taken() -> Column:
    """Whether a document falls under one of its source's cuts."""
    return (F.col("size") > 0) & F.exists("cuts", lambda c: (F.col("size") <= c["most"]) & (F.col("rank") <= c["rank"]))


def _fill(ranked: DataFrame, nearest: bool) -> dict[int, tuple[float, float, int]]:
    """Per source the next cut: a largest size, the rank up to which such documents are taken, and their total.

    Documents that fit what the target lacks (``gap``) are taken in the order of
    their ranks, as long as the total still fits; with ``nearest``, all sizes
    count and the last one is taken if that brings the total closer to the target.
    """
    open_ = ranked.filter(~_taken() & (F.col("size") > 0) & (F.col("gap") > 0) & (F.lit(nearest) | (F.col("size") <= F.col("gap"))))
    open_ = open_.withColumn("range", F.floor(F.col("rank") / (1 + F.col("rank")) * RANGES))
    earlier = Window.partitionBy("no").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (open_.groupBy("no", "gap", "range").agg(F.sum("size").alias("amount"))
              .withColumn("before", F.coalesce(F.sum("amount").over(earlier), F.lit(0))))
    crossing = (ranges.filter("before <= gap").groupBy("no")
                .agg(F.max(F.struct("range", "before")).alias("at")).select("no", "at.range", "at.before"))
    ranks = open_.join(crossing, ["no", "range"]).groupBy("no", "gap", "before", "rank").agg(F.sum("size").alias("amount"))
    total = F.col("before") + F.sum("amount").over(Window.partitionBy("no").orderBy("rank"))
    over = F.col("total") - F.col("gap")
    fits = over <= (F.col("amount") / 2 if nearest else F.lit(0))
    ends = (ranks.withColumn("total", total).groupBy("no", "gap", "before")
            .agg(F.max(F.when(fits, F.struct("rank", "total"))).alias("last"), F.min("rank").alias("lowest")))
    return {r["no"]: (math.inf if nearest else r["gap"], *(r["last"] or (math.nextafter(r["lowest"], 0), r["before"]))) for r in ends.collect()}


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3, seed: int = 7,
        doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How often the mix takes each document, so that sources reach their target shares.

    A source whose target is 2.4 times its size takes every document twice for
    certain, and some of them once more.  For the latter,
    documents are ranked by their random odds divided by their inclusion odds and
    taken in that order until the target is met, as near as whole documents allow.
    Inclusion odds grow with the square root of a document's size: long documents are
    likelier to be taken, as they are scarce and hold context that short ones lack.
    Sizes are words.  Returns ``row`` (the input's columns), ``size``,
    ``source_size``, ``target`` and ``copies``.  Reruns agree, whatever the
    partitioning.  Empty documents are taken as often as all documents of their
    source are for certain; rows that repeat each other share their fate.

    The list of sources, one short row each, is kept on the driver.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), 11).cast("double") + 0.5) / float(1 << 53)
    sized = docs.select(F.struct(*docs.columns).alias("row"), word_count(F.col(text)).alias("size"),
                        F.col(source).alias("source"), uniform.alias("u"))
    slim = stored(sized.select("size", "source", "u"), "sizes")
    totals = slim.groupBy("source").agg(F.sum("size"), F.count(F.when(F.col("size") > 0, 1))).collect()
    sizes, counts = {r[0]: r[1] for r in totals}, {r[0]: r[2] for r in totals}
    plan = {}
    for no, (name, target) in enumerate(share_out(sizes, weights, most).items()):
        whole = math.floor(target / sizes[name]) if sizes[name] else 1
        rest = target - whole * sizes[name]
        plan[no] = {"name": name, "source_size": sizes[name], "target": target, "whole": whole,
                    "chance": rest / max(1, sizes[name]), "mean": sizes[name] / max(1, counts[name]), "gap": rest, "cuts": []}

    def ranked(rows: DataFrame) -> DataFrame:
        kind = docs.schema[source].dataType.simpleString()
        sources = docs.sparkSession.createDataFrame(
            [(no, *p.values()) for no, p in plan.items()],
            f"no int, name {kind}, source_size long, target double, whole long, chance double, mean double, gap double, cuts array<struct<most:double,rank:double>>")
        sources = F.broadcast(sources) if len(plan) <= FEW_SOURCES else sources
        odds = F.when((F.col("chance") > 0) & (F.col("size") > 0), F.col("chance") / (1 - F.col("chance")) * F.sqrt(F.col("size") / F.col("mean")))
        return rows.join(sources, F.col("source").eqNullSafe(F.col("name"))).withColumn("rank", F.col("u") / (1 - F.col("u")) / odds)

    for i in range(PASSES + 1):
        for no, (largest, rank, total) in _fill(ranked(slim).filter("chance > 0"), nearest=i == PASSES).items():
            plan[no]["cuts"].append((largest, rank))
            plan[no]["gap"] -= total
    more = F.coalesce(_taken(), F.lit(False)).cast("long")
    return ranked(sized).select("row", "size", "source_size", "target", (F.col("whole") + more).alias("copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as many times as it is taken, with its columns unchanged."""
    return mix(docs, **options).filter("copies > 0").select("row", F.explode(F.expr("sequence(1, copies)"))).select("row.*")
