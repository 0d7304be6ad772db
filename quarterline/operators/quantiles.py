"""Exact quantiles of many groups without ordering any group as a whole."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, keys: list[str], value: str, shares: dict[str, float], ranges: int = 64) -> DataFrame:
    """Quantiles with linear interpolation, as one column per entry of ``shares``.

    A sketch splits each group's values into about equal ranges, and the rows of
    every range are counted.  That tells which ranges hold the wanted ranks, and
    only their distinct values are put in order.  The edges of the ranges
    may be inexact; the result is not.  Nulls do not count, and groups without
    values are left out.  Keys must not be null.
    """
    rows = df.select(*keys, F.col(value).alias("_v")).where("_v is not null")
    edges = rows.groupBy(*keys).agg(
        F.percentile_approx("_v", [i / ranges for i in range(1, ranges)], 100 * ranges).alias("_edges"), F.count("*").alias("_n"))
    values = rows.join(edges, keys).withColumn("_range", F.size(F.filter("_edges", lambda e: e < F.col("_v"))))

    def running(*by: str, order: str) -> Window:
        return Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    counts = values.groupBy(*keys, "_range", "_n").agg(F.count("*").alias("_held")).withColumn(
        "_before", F.coalesce(F.sum("_held").over(running(*keys, order="_range")), F.lit(0)))
    ranks = F.array_distinct(F.array(*(r for s in shares.values() for r in (_rank(s), F.ceil(_place(s))))))
    wanted = counts.withColumn("_ranks", F.filter(ranks, lambda r: (r >= F.col("_before")) & (r < F.col("_before") + F.col("_held"))))
    wanted = wanted.where(F.size("_ranks") > 0).select(*keys, "_range", "_before", "_ranks")

    distinct = values.join(wanted.select(*keys, "_range"), [*keys, "_range"], "left_semi").groupBy(*keys, "_range", "_n", "_v").agg(
        F.count("*").alias("_held")).withColumn("_below", F.coalesce(F.sum("_held").over(running(*keys, "_range", order="_v")), F.lit(0)))
    found = distinct.join(wanted, [*keys, "_range"]).withColumn("_rank", F.explode("_ranks"))
    start = F.col("_before") + F.col("_below")
    found = found.where((F.col("_rank") >= start) & (F.col("_rank") < start + F.col("_held")))
    at = found.groupBy(*keys, "_n").agg(F.map_from_entries(F.collect_list(F.struct("_rank", "_v"))).alias("_at"))

    def quantile(share: float):
        low, high = F.col("_at")[_rank(share)], F.col("_at")[F.ceil(_place(share))]
        return F.when(low == high, low).otherwise(low + (high - low) * (_place(share) - _rank(share)))

    return at.select(*keys, *(quantile(s).alias(name) for name, s in shares.items()))


def _place(share: float):
    """Where the quantile lies among the ordered values, counted from 0."""
    return (F.col("_n") - 1) * F.lit(float(share))


def _rank(share: float):
    return F.floor(_place(share))
