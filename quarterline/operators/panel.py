"""The quarterly panel: statements joined to quarter-end prices, forward returns, labels, splits.

The panel has one row per company and statement date.  Prices enter through
``quarter_end_closes`` (one row per ticker and quarter), so the price feed is
reduced to quarter granularity before any join with the statements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterline.functions import div, nan_to_null, quarter_label
from quarterline.operators import prices as P
from quarterline.operators.fundamentals import dedup_fundamentals


def ticker_map(symbols: DataFrame) -> DataFrame:
    """Statement search term -> price symbol (trimmed, upper-cased).

    A term listed with several symbols resolves to the smallest one, so the
    map stays one row per ``source_key``.
    """
    return (
        symbols.select(F.trim("source_key").alias("source_key"), F.upper(F.trim("ticker")).alias("ticker"))
        .groupBy("source_key")
        .agg(F.min("ticker").alias("ticker"))
    )


def forward_return(x, horizon: int = 4, w: Window | None = None):
    """``x[+h] / x - 1`` over an ordered window; null without the later row or when it is 0."""
    later = F.lead(x, horizon).over(w)
    return F.when(later.isNull() | (later == 0), F.lit(None).cast("double")).otherwise(div(later, x) - F.lit(1.0))


def attach_forward_returns(panel: DataFrame, horizon: int = 4, threshold: float = 0.1, per: tuple[str, ...] = ()) -> DataFrame:
    """Per ticker in date order: forward-fill close and sp500, then one-year forward returns.

    ``per`` names further columns that keep rows apart, such as the day of a snapshot.

    Rows without a ticker get null returns.  They are windowed by their own
    company key instead of a shared null ticker, so unmapped companies never
    pile up in one window partition.
    """
    part = F.coalesce(F.col("ticker"), F.concat(F.lit("\u0000"), F.col("source_key")))
    panel = panel.withColumn("_p", part)  # as a column, so that all windows share one shuffle
    w = Window.partitionBy("_p", *per).orderBy("date", "source_key")
    fill = w.rowsBetween(Window.unboundedPreceding, 0)
    priced = F.col("ticker").isNotNull()
    out = panel.withColumns({
        "_c": F.last("close", ignorenulls=True).over(fill),
        "_s": F.last("sp500", ignorenulls=True).over(fill),
    }).withColumns({
        "close_yoypc": F.when(priced, forward_return(F.col("_c"), horizon, w)),
        "sp500_yoypc": F.when(priced, forward_return(F.col("_s"), horizon, w)),
    }).drop("_c", "_s", "_p")
    excess = nan_to_null(F.col("close_yoypc") - F.col("sp500_yoypc"))
    return out.withColumn("outperforms", F.coalesce(excess > F.lit(threshold), F.lit(False)))


PANEL_COLUMNS = [
    "source_key", "ticker", "date", "year", "quarter", "close", "sp500", "close_yoypc", "sp500_yoypc", "outperforms",
]


def panel_from_parts(keys: DataFrame, tmap: DataFrame, daily: DataFrame, calendar: DataFrame,
                     index_bars: DataFrame, threshold: float = 0.1) -> DataFrame:
    """The panel for the statement keys given, from already reduced inputs.

    ``keys``: (source_key, date); ``tmap``: (source_key, ticker); ``daily``:
    daily closes (ticker, date, close); ``calendar``: the trading dates.
    Used by the full build and by the incremental refresh of a few companies.
    """
    keys = keys.select("source_key", "date").withColumn("quarter", quarter_label("date"))
    qcal = P.quarter_calendar(calendar).select("quarter", "qend")
    qclose = P.quarter_end_closes(daily, calendar).select("ticker", "quarter", "close")
    idx = P.index_daily(index_bars).select(F.col("bar_date").alias("qend"), F.col("sp500_adj").alias("sp500"))
    base = (
        keys.join(tmap, "source_key", "left")
        .join(F.broadcast(qcal), "quarter", "left")  # one row per quarter of the time span
        .join(qclose, ["ticker", "quarter"], "left")
        .join(F.broadcast(idx), "qend", "left")  # one row per trading day of the span
        .withColumn("sp500", F.when(F.col("ticker").isNotNull(), F.col("sp500")))
        .withColumn("year", F.year("date"))
    )
    return attach_forward_returns(base, threshold=threshold).select(*PANEL_COLUMNS)


def quarterly_panel(fundamentals: DataFrame, symbols: DataFrame, quotes: DataFrame, index_bars: DataFrame,
                    threshold: float = 0.1, dedup: DataFrame | None = None) -> DataFrame:
    """One row per (source_key, date) with quarter-end prices and forward returns.

    ``close`` is the ticker's latest daily close on or before the last trading
    date of the statement date's calendar quarter; ``sp500`` is the benchmark's
    adjusted close on that date.  Returns are null for rows without a ticker.
    """
    dedup = dedup_fundamentals(fundamentals) if dedup is None else dedup
    daily = P.daily_closes(quotes)
    return panel_from_parts(dedup, ticker_map(symbols), daily, P.trading_calendar(daily), index_bars, threshold)


def training_labels(panel: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Outperformance label: ``100 * close_yoypc - 100 * sp500_yoypc >= 100 * threshold``.

    Rows are the panel rows with a ticker.  A missing excess return gives a
    false label.  A negative threshold is rejected.
    """
    if threshold < 0:
        raise ValueError("threshold must not be negative")
    rows = panel.where(F.col("ticker").isNotNull())
    excess = nan_to_null(F.lit(100.0) * F.col("close_yoypc") - F.lit(100.0) * F.col("sp500_yoypc"))
    return rows.withColumn("excess_pts", excess).withColumn(
        "label", F.coalesce(F.col("excess_pts") >= F.lit(100.0 * threshold), F.lit(False))
    )


def cutoff_split(df: DataFrame, cutoff: str = "2023-09-30", date_col: str = "date") -> DataFrame:
    """Adds ``in_sample``: true when the date is on or before the cutoff."""
    return df.withColumn("in_sample", F.col(date_col) <= F.to_date(F.lit(cutoff)))


def quarter_positions(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Distinct quarters of ``df`` with their 0-based position and count.

    Bounded by the number of quarters in the span, whatever the row count.
    """
    q = df.select(quarter_label(date_col).alias("quarter")).distinct()
    return q.select(
        "quarter",
        (F.row_number().over(Window.orderBy("quarter")) - 1).alias("position"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("n_quarters"),
    )


def chronological_split(df: DataFrame, test_size: float = 0.2, date_col: str = "date") -> DataFrame:
    """Adds ``quarter``, ``position`` and ``is_train``.

    With n distinct quarters the first ``int((1 - test_size) * n)`` train
    (double arithmetic, truncated); all rows of a quarter share a side.
    """
    pos = quarter_positions(df, date_col)
    cut = F.floor((F.lit(1.0) - F.lit(float(test_size))) * F.col("n_quarters"))
    pos = pos.withColumn("is_train", F.col("position") < cut)
    return df.withColumn("quarter", quarter_label(date_col)).join(F.broadcast(pos), "quarter", "left")


def seeded_uniform(seed: int, *cols):
    """A uniform draw in [0, 1) determined by the seed and the key columns only."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2 ** 53))


def random_split(df: DataFrame, test_size: float = 0.2, seed: int = 137, keys=("source_key", "date")) -> DataFrame:
    """Adds ``is_test`` from a seeded hash of the row key.

    The draw does not depend on partitioning or row order, so the same data
    and seed always give the same split.
    """
    return df.withColumn("is_test", seeded_uniform(seed, *keys) < F.lit(float(test_size)))


def ordered_tail_split(df: DataFrame, test_size: float = 0.2, order=("date", "source_key")) -> DataFrame:
    """Adds ``is_test`` for the last ``ceil(test_size * n)`` rows in ``order``.

    The cut is found from per-date counts (one row per date) and only rows of
    the cut date are ranked, so no global sort of the rows is needed.
    """
    first, rest = order[0], list(order[1:])
    per_date = df.groupBy(first).agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(first).rowsBetween(Window.unboundedPreceding, 0)
    per_date = per_date.withColumns({
        "cum": F.sum("n").over(w), "total": F.sum("n").over(Window.partitionBy())
    }).withColumn("n_train", F.col("total") - F.ceil(F.lit(float(test_size)) * F.col("total")))
    per_date = per_date.withColumn("before", F.col("cum") - F.col("n"))
    joined = df.join(F.broadcast(per_date.select(first, "before", "cum", "n_train")), first, "left")
    rank_in_date = F.row_number().over(Window.partitionBy(first).orderBy(*rest)) if rest else F.lit(1)
    is_test = (
        F.when(F.col("before") >= F.col("n_train"), True)
        .when(F.col("cum") <= F.col("n_train"), False)
        .otherwise(F.col("before") + rank_in_date > F.col("n_train"))
    )
    return joined.withColumn("is_test", is_test).drop("before", "cum", "n_train")


def filter_periods(df: DataFrame, periods: DataFrame | list[str], col: str = "quarter") -> DataFrame:
    """Rows whose period is in a set: a list of labels, or a table with a ``col`` column."""
    if isinstance(periods, list):
        return df.where(F.col(col).isin(periods))
    return df.join(periods.select(col).distinct(), col, "left_semi")


def union_entities(frames: list[DataFrame]) -> DataFrame:
    """Stack per-entity frames by column name, keeping duplicates; missing columns become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
