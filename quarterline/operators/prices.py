"""Price-feed operators: daily closes, the trading calendar, grids and fills.

The feed holds raw prints: several per day for the most traded symbols,
re-deliveries, late loads and corrections.  Everything downstream works from
one *daily close* per ticker and day, chosen by a single aggregation that is
dealt out by ticker and day, so a hot symbol never lands whole in one task.  Per-ticker windows then run over at most one row per trading day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterline.functions import quarter_index, quarter_label, utc_date
from quarterline.session import materialize

#: Prints of the feed, or prices of the matrix, that one task groups.
ROWS_PER_TASK = 250_000


def daily_closes(quotes: DataFrame, price_col: str = "adj_close") -> DataFrame:
    """One row per (ticker, date): the latest print of the day with a price.

    The winning row has the latest ``quoted_at``; ties go to the later
    ``loaded_at`` and then the larger ``quote_id``.  Rows whose ``price_col``
    is null are ignored.  Columns: ticker, date, close (= ``price_col``),
    raw_close, quote_id.  The feed is dealt out by ticker and day into parts of
    bounded size, so what a task sorts does not grow with the feed.
    """
    best = F.max(
        F.struct(
            F.col("quoted_at"), F.col("loaded_at"), F.col("quote_id"),
            F.col(price_col).alias("price"), F.col("close").alias("raw_close"),
        )
    )
    return (
        quotes.where(F.col(price_col).isNotNull())
        .select("ticker", utc_date("quoted_at").alias("date"), "quoted_at", "loaded_at", "quote_id", price_col, "close")
        .repartition(1 + quotes.count() // ROWS_PER_TASK, "ticker", "date")
        .groupBy("ticker", "date")
        .agg(best.alias("b"))
        .select(
            "ticker", "date",
            F.col("b.price").alias("close"), F.col("b.raw_close").alias("raw_close"), F.col("b.quote_id").alias("quote_id"),
        )
    )


def stored_daily_closes(quotes: DataFrame, price_col: str = "adj_close") -> DataFrame:
    """Daily closes written once to the checkpoint folder.

    The grid and quarter builders read the calendar bounds before their main
    pass; reading them from the stored daily table keeps the raw feed to a
    single scan per job.
    """
    return materialize(daily_closes(quotes, price_col))


def trading_calendar(daily: DataFrame) -> DataFrame:
    """Dates on which any ticker has a daily close (one row per date)."""
    return daily.select("date").distinct()


def _calendar_bounds(calendar: DataFrame):
    row = calendar.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    return row["lo"], row["hi"]


def price_grid(daily: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Every ticker with a daily close on every calendar date; gaps are null.

    The grid is built by exploding each ticker's date range and keeping the
    calendar dates with an equi-join, so no product of two tables is formed.
    Columns: ticker, date, close.
    """
    calendar = trading_calendar(daily) if calendar is None else calendar
    lo, hi = _calendar_bounds(calendar)
    if lo is None:
        return daily.select("ticker", "date", "close").limit(0)
    tickers = daily.select("ticker").distinct()
    days = tickers.select("ticker", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("date"))
    grid = days.join(F.broadcast(calendar), "date", "inner")  # one row per day of the time span
    return grid.join(daily.select("ticker", "date", "close"), ["ticker", "date"], "left").select("ticker", "date", "close")


def forward_fill(df: DataFrame, entity: str, order: str, cols: list[str]) -> DataFrame:
    """Carry the last non-null value of each column forward per entity.

    Leading gaps stay null.  Example: null, 2, null, 4 becomes null, 2, 2, 4.
    """
    w = Window.partitionBy(entity).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})


def forward_filled_prices(daily: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """The price grid with each gap filled from the ticker's last close.

    Columns: ticker, date, close, filled (true where the value was carried).
    """
    grid = price_grid(daily, calendar).withColumn("raw", F.col("close"))
    filled = forward_fill(grid, "ticker", "date", ["close"])
    return filled.select(
        "ticker", "date", "close", (F.col("raw").isNull() & F.col("close").isNotNull()).alias("filled")
    )


def quarter_calendar(calendar: DataFrame) -> DataFrame:
    """Per calendar quarter, its last trading date ``qend``.

    One row per quarter of the span, so the table is bounded by the length of
    the time span, not by the data volume.
    """
    return calendar.groupBy(quarter_label("date").alias("quarter")).agg(
        F.max("date").alias("qend"), F.first(quarter_index("date")).alias("qidx")
    )


def index_daily(index_bars: DataFrame) -> DataFrame:
    """One benchmark bar per date; repeated bars count once, the larger value wins."""
    return index_bars.groupBy("bar_date").agg(
        F.max("adj_close").alias("sp500_adj"), F.max("close").alias("sp500_close")
    )


def quarter_end_closes(daily: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Each ticker's latest close on or before the last trading date of every quarter.

    Quarters without a print of the ticker carry the previous quarter's close;
    quarters before its first print are null.  The fill runs over one row per
    ticker and quarter instead of the daily grid.
    Columns: ticker, quarter, qidx, qend, close.
    """
    calendar = trading_calendar(daily) if calendar is None else calendar
    qcal = quarter_calendar(calendar)
    bounds = qcal.agg(F.min("qidx").alias("lo"), F.max("qidx").alias("hi")).first()
    if bounds["lo"] is None:
        none = {"quarter": "string", "qidx": "int", "qend": "date", "close": "double"}
        return daily.select("ticker", *(F.lit(None).cast(kind).alias(name) for name, kind in none.items())).limit(0)
    last_in_quarter = (
        daily.groupBy("ticker", quarter_index("date").alias("qidx"))
        .agg(F.max_by("close", "date").alias("close"))
    )
    tickers = daily.select("ticker").distinct()
    grid = tickers.select(
        "ticker", F.explode(F.sequence(F.lit(bounds["lo"]), F.lit(bounds["hi"]))).alias("qidx")
    ).join(F.broadcast(qcal), "qidx", "inner")
    joined = grid.join(last_in_quarter, ["ticker", "qidx"], "left")
    return forward_fill(joined, "ticker", "qidx", ["close"]).select("ticker", "quarter", "qidx", "qend", "close")


def quarter_end_prices(daily: DataFrame, index_bars: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Quarter-end closes with the benchmark's adjusted and raw close on ``qend``."""
    q = quarter_end_closes(daily, calendar)
    idx = index_daily(index_bars).withColumnRenamed("bar_date", "qend")
    return q.join(F.broadcast(idx), "qend", "left").select("ticker", "quarter", "qend", "close", "sp500_adj", "sp500_close")


# Prices are summed as decimals with 6 places: the sums are exact, so a window
# over a stale (forward-filled) price averages to exactly that price.
PRICE_DECIMAL = "decimal(24,6)"


def with_moving_averages(df: DataFrame, windows=(15, 50, 200), col: str = "close", entity: str = "ticker",
                         order: str = "date") -> DataFrame:
    """Adds ``ma<n>`` columns: n-row means per entity, missing values counted as 0.

    ``ma<n>`` is null on the first n - 1 rows.  Each mean is the difference of
    an exact running sum and the same sum n rows earlier, so the cost does not
    grow with the window width.
    """
    w = Window.partitionBy(entity).orderBy(order)
    x = F.coalesce(F.col(col), F.lit(0.0)).cast(PRICE_DECIMAL)
    df = df.withColumns({
        "_cum": F.sum(x).over(w.rowsBetween(Window.unboundedPreceding, 0)), "_rn": F.row_number().over(w)
    })
    zero = F.lit(0).cast(PRICE_DECIMAL)
    means = {
        f"ma{n}": F.when(
            F.col("_rn") >= n, ((F.col("_cum") - F.coalesce(F.lag("_cum", n).over(w), zero)) / F.lit(n)).cast("double")
        )
        for n in windows
    }
    return df.withColumns(means).drop("_cum", "_rn")


def moving_average_flags(filled: DataFrame, windows=(15, 50, 200)) -> DataFrame:
    """Moving averages of the forward-filled daily series at quarter ends, and trend flags.

    Missing values count as 0 in the sums; ``ma_n`` is null on a ticker's
    first n - 1 calendar rows.  Flags are 1 when strictly greater, else 0:
    close above each average, short above middle, middle above long.
    Columns: ticker, quarter, close, ma<short>, ma<mid>, ma<long> and five flags.
    """
    short, mid, long_ = windows
    series = with_moving_averages(filled, windows).withColumn("quarter", quarter_label("date"))
    qend = Window.partitionBy("ticker", "quarter")
    at_qend = series.withColumn("qend", F.max("date").over(qend)).where(F.col("date") == F.col("qend"))

    def gt(a, b):
        return F.when(F.col(a) > F.col(b), 1).otherwise(0)

    return at_qend.select(
        "ticker", "quarter", "close", *[f"ma{n}" for n in windows],
        gt("close", f"ma{short}").alias(f"close_ab_{short}"),
        gt("close", f"ma{mid}").alias(f"close_ab_{mid}"),
        gt("close", f"ma{long_}").alias(f"close_ab_{long_}"),
        gt(f"ma{short}", f"ma{mid}").alias(f"ab_{short}_{mid}"),
        gt(f"ma{mid}", f"ma{long_}").alias(f"ab_{mid}_{long_}"),
    )


def unpivot_prices(wide: DataFrame, date_col: str = "date") -> DataFrame:
    """Wide prices (one column per ticker) -> long (date, ticker, close) rows, nulls kept."""
    tickers = [c for c in wide.columns if c != date_col]
    return wide.unpivot([date_col], tickers, "ticker", "close").select(date_col, "ticker", "close")


def drop_empty_entities(df: DataFrame, entity: str = "ticker", col: str = "close") -> DataFrame:
    """Remove entities that have no non-null ``col`` at all."""
    priced = df.groupBy(entity).agg(F.count(col).alias("_n")).where("_n > 0").select(entity)
    return df.join(priced, entity, "left_semi")


def price_matrix(filled: DataFrame) -> DataFrame:
    """Wide layout: one row per date, one column per ticker that has any price.

    The column list is the distinct ticker set (the width of the result), read
    once before the pivot so Spark does not have to discover it.  Each task lays
    out a few whole dates, fewer when there are more tickers.
    """
    filled = materialize(filled)
    priced = filled.groupBy("ticker").agg(F.count("close").alias("n")).where("n > 0")
    tickers = sorted(r["ticker"] for r in priced.select("ticker").collect())
    by_date = filled.repartitionByRange(1 + filled.count() // ROWS_PER_TASK, "date")
    return by_date.groupBy("date").pivot("ticker", tickers).agg(F.first("close")).orderBy("date")
