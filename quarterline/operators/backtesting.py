"""Backtests that know only what was known at the time, and the daily value of what they hold."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterline.functions import div, quarter_index
from quarterline.operators import prices as P


def with_known_quarter(panel: DataFrame, horizon: int = 4) -> DataFrame:
    """Adds ``known_quarter``: when a row's forward return became known.

    That is the quarter of the ticker's row ``horizon`` rows later, whose price the return
    ends with; null if there is none yet.
    """
    w = Window.partitionBy("ticker").orderBy("date", "source_key")
    return panel.withColumn("known_quarter", F.lead("quarter", horizon).over(w))


def training_sizes(rows: DataFrame) -> DataFrame:
    """Per quarter: its rows, and how many rows of either label were known by then.

    One row per quarter of the span, so the running sums cover a short table.
    """
    tested = rows.groupBy("quarter").agg(F.count("*").alias("n_test"))
    known = rows.groupBy(F.col("known_quarter").alias("quarter")).agg(
        F.count(F.when(F.col("label"), 1)).alias("true"), F.count(F.when(~F.col("label"), 1)).alias("false"))
    so_far = Window.orderBy("quarter").rowsBetween(Window.unboundedPreceding, 0)
    both = tested.join(known.where("quarter is not null"), "quarter", "full").fillna(0)
    both = both.withColumns({f"n_{c}": F.sum(c).over(so_far) for c in ("true", "false")})
    return both.where("n_test > 0").select("quarter", "n_test", "n_true", "n_false")


def index_on_calendar(index_bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """The benchmark's adjusted close on every trading date, from the latest bar up to then that has one.

    Both tables have one row per day of the span, so one task orders them.
    """
    bars = P.index_daily(index_bars).select(F.col("bar_date").alias("date"), F.col("sp500_adj").alias("bar"))
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    days = calendar.withColumn("trading", F.lit(True)).join(bars, "date", "full")
    return days.withColumn("index_close", F.last("bar", ignorenulls=True).over(w)).where("trading").select("date", "index_close")


def holding_days(calendar: DataFrame, quarters: DataFrame, horizon: int = 4) -> DataFrame:
    """Trading dates of each quarter's holding time: from its last one to that of the quarter ``horizon`` later.

    Every date lies in at most ``horizon`` + 1 holding times, so dates are expanded to those
    instead of being compared with all of them.  Columns: quarter, first_day, date.
    """
    ends = P.quarter_calendar(calendar).join(quarters.distinct(), "quarter").select("quarter", "qidx", F.col("qend").alias("first_day"))
    back = F.sequence(F.lit(-horizon), F.lit(0))
    days = calendar.select("date", F.explode(F.transform(back, lambda k: quarter_index("date") + k)).alias("qidx"))
    return days.join(ends, "qidx").where("date >= first_day").select("quarter", "first_day", "date")


def daily_value(picks: DataFrame, filled: DataFrame, days: DataFrame, index: DataFrame) -> DataFrame:
    """Value of equal parts of each quarter's picks on every day they are held, next to the index.

    ``picks``: (quarter, ticker); ``filled``: forward-filled closes (ticker, date, close);
    ``days``: see :func:`holding_days`; ``index``: (date, index_close).  Picks without a
    positive close on the first day are left out.  Without any, the index is held.
    """
    closes = filled.join(picks.select("ticker").distinct(), "ticker", "left_semi").join(F.broadcast(days), "date")
    held = closes.join(picks.select("quarter", "ticker").distinct(), ["quarter", "ticker"], "left_semi")
    bought = held.where((F.col("date") == F.col("first_day")) & (F.col("close") > 0)).select("quarter", "ticker", F.col("close").alias("paid"))
    values = held.join(bought, ["quarter", "ticker"]).groupBy("quarter", "date").agg(
        F.count("*").alias("n_held"), F.avg(F.col("close") / F.col("paid")).alias("value"))
    start = index.select(F.col("date").alias("first_day"), F.col("index_close").alias("index_start"))
    rows = days.join(index, "date", "left").join(start, "first_day", "left").withColumn("index_value", div("index_close", "index_start"))
    return rows.join(values, ["quarter", "date"], "left").select(
        "quarter", F.col("date").alias("trade_date"), F.coalesce("n_held", F.lit(0)).cast("long").alias("n_held"),
        F.when(F.col("n_held") > 0, F.col("value")).otherwise(F.col("index_value")).alias("value"), "index_value")


def sector_attribution(scored: DataFrame, symbols: DataFrame) -> DataFrame:
    """Allocation and selection effect per quarter and sector.

    Allocation is the gain from holding more or less of a sector than the market does, selection that from
    the stocks held in it; over a quarter's sectors both add up to the picks' lead over the mean of all rows.
    """
    sectors = symbols.groupBy(F.trim("source_key").alias("source_key"), F.upper(F.trim("ticker")).alias("ticker")).agg(F.min("sector").alias("sector"))
    rows = scored.join(sectors, ["source_key", "ticker"], "left")
    per = rows.groupBy("quarter", "sector").agg(
        F.count("*").alias("n_rows"), F.count(F.when(F.col("prediction"), 1)).alias("n_picks"),
        F.sum("close_yoypc").alias("_sum"), F.avg("close_yoypc").alias("sector_return"),
        F.avg(F.when(F.col("prediction"), F.col("close_yoypc"))).alias("pick_return"))
    whole = Window.partitionBy("quarter")  # a few sectors each
    total = {name: F.sum(name).over(whole) for name in ("n_rows", "n_picks", "_sum")}
    held, market = F.try_divide("n_picks", total["n_picks"]), F.col("n_rows") / total["n_rows"]
    selection = held * F.coalesce(F.col("pick_return") - F.col("sector_return"), F.lit(0.0))
    return per.select("quarter", "sector", "n_rows", "n_picks", "sector_return", "pick_return",
                      ((held - market) * (F.col("sector_return") - total["_sum"] / total["n_rows"])).alias("allocation"),
                      selection.alias("selection"))


#: Rows of a quarter that one task draws from at once, and how many values it shuffles at a time.
DRAW_BLOCK, DRAW_CELLS = 2000, 2_000_000


def drawn_sums(values: np.ndarray, taken: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Sum of as many random values as each entry of ``taken`` says, none twice within an entry."""
    sums = np.empty(len(taken))
    step = max(1, DRAW_CELLS // max(1, len(values)))
    for at in range(0, len(taken), step):
        some = taken[at:at + step]
        order = rng.permuted(np.broadcast_to(values, (len(some), len(values))), axis=1)
        running = np.concatenate([np.zeros((len(some), 1)), order.cumsum(axis=1)], axis=1)
        sums[at:at + step] = running[np.arange(len(some)), some]
    return sums


def random_picks(scored: DataFrame, draws: int, seed: int, block: int = DRAW_BLOCK) -> DataFrame:
    """Mean return of ``draws`` random choices of as many of a quarter's rows as were picked.

    Every choice is equally likely.  A large quarter is dealt to several tasks by a
    hash.  How many rows a draw takes from each part follows the hypergeometric
    distribution, which all tasks of a quarter compute from the same seed.
    Columns: quarter, draw, mean.
    """
    size = scored.groupBy("quarter").agg(F.count("*").alias("n"), F.count(F.when(F.col("prediction"), 1)).alias("k")).where("k > 0")
    part = F.pmod(F.xxhash64("source_key", "date"), F.ceil(F.col("n") / block)).cast("int").alias("part")
    rows = scored.join(size, "quarter").select("quarter", "k", part, "close_yoypc")
    sizes = rows.groupBy("quarter", "k", "part").agg(F.count("*").alias("size"))
    dealt = sizes.join(sizes.groupBy("quarter").agg(F.array_sort(F.collect_list(F.struct("part", "size"))).alias("parts")), "quarter").select(
        "quarter", "part", "k", "parts.part", "parts.size").toDF("quarter", "part", "k", "parts", "sizes")

    def draw(frame: pd.DataFrame, plan: pd.DataFrame) -> pd.DataFrame:
        one = plan.iloc[0]
        start = [seed, crc32(one["quarter"].encode())]
        shares = np.random.default_rng(start).multivariate_hypergeometric(np.asarray(one["sizes"], np.int64), int(one["k"]), draws, method="marginals")
        taken = shares[:, list(one["parts"]).index(one["part"])]
        sums = drawn_sums(np.sort(frame["close_yoypc"].to_numpy(float)), taken, np.random.default_rng([*start, int(one["part"])]))
        return pd.DataFrame({"quarter": one["quarter"], "draw": np.arange(draws), "mean": sums / one["k"]})

    found = rows.groupBy("quarter", "part").cogroup(dealt.groupBy("quarter", "part")).applyInPandas(draw, "quarter string, draw int, mean double")
    return found.groupBy("quarter", "draw").agg(F.sum("mean").alias("mean"))


def pick_luck(scored: DataFrame, draws: int = 20_000, seed: int = 137) -> DataFrame:
    """How likely random picks do at least as well as the backtest's, per quarter and over all quarters.

    ``scored`` has source_key, date, quarter, ticker, prediction and close_yoypc.  With 20,000 draws
    the standard error of ``p_luck`` is below 0.004.  The row 'all' compares plain means
    over the quarters with picks.
    """
    picked = F.col("prediction")
    per = scored.groupBy("quarter").agg(
        F.count("*").alias("n_rows"), F.count(F.when(picked, 1)).alias("n_picks"), F.array_sort(F.collect_list(F.when(picked, F.col("ticker")))).alias("tickers"),
        F.avg(F.when(picked, F.col("close_yoypc"))).alias("pick_return"), F.avg("close_yoypc").alias("luck_return"))
    per = per.withColumn("luck_return", F.when(F.col("n_picks") > 0, F.col("luck_return")))
    whole = per.agg(F.lit("all").alias("quarter"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_rows", "n_picks")),
                    F.lit(None).cast("array<string>").alias("tickers"), *(F.avg(c).alias(c) for c in ("pick_return", "luck_return")))
    both = per.unionByName(whole)
    drawn = random_picks(scored, draws, seed)
    drawn = drawn.unionByName(drawn.groupBy("draw").agg(F.avg("mean").alias("mean")).withColumn("quarter", F.lit("all")))
    rounding = 1e-9 * F.greatest(F.lit(1.0), F.abs("pick_return"))
    reached = (F.col("mean") >= F.col("pick_return") - rounding).cast("double")
    chance = drawn.join(both.select("quarter", "pick_return"), "quarter").groupBy("quarter").agg(F.avg(reached).alias("p_luck"))
    return both.join(chance, "quarter", "left")
