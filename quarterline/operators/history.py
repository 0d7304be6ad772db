"""The quarterly panel as it stood on any day, from the days on which its inputs arrived.

Statement rows arrive at the end of their quarter.  What a panel row shows can change later,
when prices of its quarter arrive late or are corrected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterline.functions import quarter_index, quarter_label_from_index, utc_date
from quarterline.operators import panel as PN
from quarterline.operators import prices as P

VERSION_COLUMNS = ["source_key", "date", "known_from", "known_to", *(c for c in PN.PANEL_COLUMNS if c not in ("source_key", "date"))]


def quarter_end(qidx: str):
    """Last day of the calendar quarter with this index."""
    return F.last_day(F.make_date(F.floor(F.col(qidx) / 4).cast("int"), (F.col(qidx) % 4 * 3 + 3).cast("int"), F.lit(1)))


def _changes(events: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The running maximum of ``value`` by day, as spans ``known_from`` to before ``known_until`` without a change."""
    by_day = Window.partitionBy(*keys).orderBy("known_from")
    so_far = events.groupBy(*keys, "known_from").agg(F.max(value).alias(value)).withColumn(
        value, F.max(value).over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    changed = so_far.withColumn("_before", F.lag(value).over(by_day)).where(~F.col("_before").eqNullSafe(F.col(value)))
    return changed.drop("_before").withColumn("known_until", F.lead("known_from").over(by_day))


def _arrivals(quotes: DataFrame) -> DataFrame:
    """Latest print per ticker, quarter traded and day of arrival; early arrivals count from the end of the quarter."""
    day = utc_date("quoted_at")
    rows = quotes.where("adj_close is not null").select(
        "ticker", day.alias("date"), quarter_index(day).cast("int").alias("qidx"), utc_date("loaded_at").alias("loaded"),
        F.struct("quoted_at", "loaded_at", "quote_id", "adj_close").alias("print"))
    rows = rows.withColumn("known_from", F.greatest("loaded", quarter_end("qidx")))
    return rows.groupBy("ticker", "qidx", "known_from").agg(F.max("print").alias("print"), F.max("date").alias("date"))


def close_versions(arrivals: DataFrame, last: int) -> DataFrame:
    """Quarter-end close per ticker and quarter up to ``last``, as known over time.

    A quarter shows the latest print of it or of the quarters before, so prints carry
    forward.  Those that had arrived by its end give its first version, and only
    later ones can change that.
    """
    seen = F.greatest("qidx", quarter_index("known_from").cast("int"))
    on_time = arrivals.groupBy("ticker", seen.alias("qidx")).agg(F.max("print").alias("print"))
    first = on_time.groupBy("ticker").agg(F.min("qidx").alias("qidx"))
    grid = first.where(F.col("qidx") <= last).select("ticker", F.explode(F.sequence("qidx", F.lit(last))).alias("qidx"))
    carried = Window.partitionBy("ticker").orderBy("qidx").rowsBetween(Window.unboundedPreceding, 0)
    start = grid.join(on_time, ["ticker", "qidx"], "left").withColumn("print", F.max("print").over(carried)).select(
        "ticker", "qidx", quarter_end("qidx").alias("known_from"), "print")
    late = arrivals.withColumn("_seen", seen).where("qidx < _seen").withColumn("qidx", F.explode(F.sequence("qidx", F.col("_seen") - 1)))
    late = late.where(F.col("qidx") <= last)
    return _changes(start.unionByName(late.select(*start.columns)), ["ticker", "qidx"], "print").select(
        "ticker", "qidx", "known_from", "known_until", F.col("print.adj_close").alias("close"))


def calendar_versions(arrivals: DataFrame, index_bars: DataFrame) -> DataFrame:
    """Benchmark close on the last trading date of every quarter, as known over time; a few rows per quarter."""
    ends = _changes(arrivals.select("qidx", "known_from", "date"), ["qidx"], "date")
    bars = P.index_daily(index_bars).select(F.col("bar_date").alias("date"), F.col("sp500_adj").alias("sp500"))
    return ends.join(bars, "date", "left").select("qidx", "known_from", "known_until", "sp500")


def _as_of(rows: DataFrame, versions: DataFrame, keys: list[str]) -> DataFrame:
    """Left join with the version that was known on ``day``."""
    spans = versions.withColumnsRenamed({k: f"_{k}" for k in keys})
    match = (F.col("known_from") <= F.col("day")) & (F.col("known_until").isNull() | (F.col("day") < F.col("known_until")))
    for k in keys:
        match = match & (F.col(k) == F.col(f"_{k}"))
    return rows.join(spans, match, "left").drop("known_from", "known_until", *(f"_{k}" for k in keys))


def panel_versions(keys: DataFrame, tmap: DataFrame, quotes: DataFrame, index_bars: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Every version of every panel row with the days on which it held; ``known_to`` is null while it holds.

    A ticker's rows are looked at on the days when one of them arrives or shows
    something new.  There are about as many such days as quarters, so this stays
    below the number of the ticker's daily prices.
    """
    rows = keys.select("source_key", "date").withColumn("qidx", quarter_index("date").cast("int"))
    rows = rows.join(tmap, "source_key", "left").withColumn("arrived", quarter_end("qidx"))
    last = rows.agg(F.max("qidx")).first()[0]
    arrivals = P.materialize(_arrivals(quotes))
    closes = P.materialize(close_versions(arrivals, last if last is not None else 0))
    calendar = P.materialize(calendar_versions(arrivals, index_bars))

    quarters = rows.where("ticker is not null").select("ticker", "qidx", F.col("arrived").alias("day")).distinct()
    days = quarters.select("ticker", "day").unionByName(
        quarters.join(closes, ["ticker", "qidx"]).select("ticker", F.col("known_from").alias("day"))).unionByName(
        quarters.join(calendar, "qidx").select("ticker", F.col("known_from").alias("day"))).distinct()
    shown = rows.join(days, "ticker").where("arrived <= day")
    shown = _as_of(_as_of(shown, closes, ["ticker", "qidx"]), calendar.withColumn("open", F.lit(True)), ["qidx"])
    shown = shown.withColumn("close", F.when(F.col("open"), F.col("close")))  # without trading dates a quarter has no end
    unmapped = rows.where("ticker is null").withColumns({
        "day": F.col("arrived"), "close": F.lit(None).cast("double"), "sp500": F.lit(None).cast("double"), "open": F.lit(None).cast("boolean")})
    labelled = shown.unionByName(unmapped).withColumns({"year": F.year("date"), "quarter": quarter_label_from_index(F.col("qidx"))})
    panels = PN.attach_forward_returns(labelled, threshold=threshold, per=("day",))

    in_time = Window.partitionBy("source_key", "date").orderBy("day")
    values = F.struct("close", "sp500", "close_yoypc", "sp500_yoypc", "outperforms")
    new = panels.withColumn("_now", values).withColumn("_before", F.lag("_now").over(in_time)).where(~F.col("_now").eqNullSafe(F.col("_before")))
    return new.withColumns({"known_from": F.col("day"), "known_to": F.date_sub(F.lead("day").over(in_time), 1)}).select(*VERSION_COLUMNS)


def panel_as_of(versions: DataFrame, day: str) -> DataFrame:
    """The panel as it stood on a day."""
    day = F.to_date(F.lit(day))
    return versions.where((F.col("known_from") <= day) & (F.col("known_to").isNull() | (F.col("known_to") >= day))).select(*PN.PANEL_COLUMNS)
