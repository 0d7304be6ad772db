"""Data-quality audits of the ticker map, the price feed, the benchmark and the statements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterline.functions import quarter_label, source_key_from_date_ticker, utc_date
from quarterline.sources.schemas import MEASURES

MICROS_PER_DAY = 86_400_000_000
#: Rows of the price feed that one task of the audit groups.
ROWS_PER_TASK = 250_000


def missing_entities(symbols: DataFrame, quotes: DataFrame) -> DataFrame:
    """Requested tickers (trimmed, upper-cased) with no quote carrying an adjusted close.

    Columns: ticker, n_quotes (all quote rows of the ticker, 0 if none).
    """
    requested = symbols.select(F.upper(F.trim("ticker")).alias("ticker")).distinct()
    stats = quotes.groupBy(F.upper("ticker").alias("ticker")).agg(
        F.count(F.lit(1)).alias("n_quotes"), F.count("adj_close").alias("n_priced")
    )
    return (
        requested.join(stats, "ticker", "left")
        .where(F.coalesce(F.col("n_priced"), F.lit(0)) == 0)
        .select("ticker", F.coalesce(F.col("n_quotes"), F.lit(0)).cast("long").alias("n_quotes"))
    )


def quote_quality_audit(quotes: DataFrame) -> DataFrame:
    """Per ticker: rows, re-deliveries, corrections, missing and zero prices, late loads, days.

    Rows are counted per print (ticker and ``quoted_at``), where corrections and
    re-deliveries are visible, then per day and per ticker.  Nearly every print is a
    group of its own, so the feed is first dealt out by ticker and day into parts of
    bounded size; a task then never holds more groups when the feed grows.
    """
    late = (F.unix_micros("loaded_at") - F.unix_micros("quoted_at")) > F.lit(MICROS_PER_DAY)
    rows = quotes.select(
        "ticker", utc_date("quoted_at").alias("day"), "quoted_at", "quote_id",
        (F.col("close").isNull() | F.col("adj_close").isNull()).alias("missing"),
        ((F.col("close") == 0) | (F.col("adj_close") == 0)).alias("zero"), late.alias("late"),
    ).repartition(1 + quotes.count() // ROWS_PER_TASK, "ticker", "day")
    per_print = rows.groupBy("ticker", "day", "quoted_at").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("quote_id").alias("ids"),
        *(F.count_if(flag).alias(name) for flag, name in (("missing", "n_null_close"), ("zero", "n_zero"), ("late", "n_late"))),
    )
    counts = ["n_rows", "n_redelivered", "n_corrected", "n_null_close", "n_zero", "n_late"]
    per_day = per_print.withColumns({
        "n_redelivered": F.col("n_rows") - F.col("ids"), "n_corrected": (F.col("ids") > 1).cast("long"),
    }).groupBy("ticker", "day").agg(*(F.sum(c).alias(c) for c in counts))
    return per_day.groupBy("ticker").agg(
        *(F.sum(c).alias(c) for c in counts),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("day").alias("n_days"),
    )


def index_bar_violations(index_bars: DataFrame) -> DataFrame:
    """One row per benchmark date breaking a rule: repeated, null adj_close, bad range, non-positive."""
    prices = ["open", "high", "low", "close", "adj_close"]
    bad_range = (F.col("high") < F.col("low")) | (
        (F.col("open") < F.col("low")) | (F.col("open") > F.col("high"))
        | (F.col("close") < F.col("low")) | (F.col("close") > F.col("high"))
    )
    non_pos = None
    for p in prices:
        c = F.col(p) <= 0
        non_pos = c if non_pos is None else non_pos | c
    per_day = index_bars.groupBy("bar_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.bool_or(F.col("adj_close").isNull()).alias("null_adj"),
        F.bool_or(F.coalesce(bad_range, F.lit(False))).alias("bad_range"),
        F.bool_or(F.coalesce(non_pos, F.lit(False))).alias("non_positive"),
    ).withColumn("repeated", F.col("n_rows") > 1)
    failing = F.col("repeated") | F.col("null_adj") | F.col("bad_range") | F.col("non_positive")
    return per_day.where(failing).select("bar_date", "n_rows", "repeated", "null_adj", "bad_range", "non_positive")


def split_index_bars(index_bars: DataFrame):
    """(clean bars, quarantined bars): every row of a failing date goes to quarantine.

    Failing dates are a small subset of the trading days of the span.
    """
    bad = index_bar_violations(index_bars).select("bar_date")
    return (
        index_bars.join(bad, "bar_date", "left_anti"),
        index_bars.join(bad, "bar_date", "left_semi"),
    )


def distinct_tickers(quotes: DataFrame) -> DataFrame:
    """Per quarter: distinct tickers (as stored) and the row count.

    The feed is reduced once to one row per quarter and ticker, before the
    shuffle, and both figures are exact.
    """
    pairs = quotes.groupBy(quarter_label(utc_date("quoted_at")).alias("quarter"), "ticker").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("quarter").agg(F.count("ticker").alias("n_tickers"), F.sum("n").alias("n_rows"))


def symbol_map_conflicts(symbols: DataFrame) -> DataFrame:
    """Values that map to more than one counterpart after normalisation, and unnormalised tickers."""
    pairs = symbols.select(
        F.upper(F.trim("ticker")).alias("t"), F.trim("source_key").alias("k"), F.col("ticker").alias("raw")
    )
    norm = pairs.select("t", "k").distinct()
    by_ticker = norm.groupBy("t").agg(F.sort_array(F.collect_set("k")).alias("counterparts")).where(
        F.size("counterparts") > 1
    ).select(F.lit("ticker").alias("side"), F.col("t").alias("value"), "counterparts")
    by_key = norm.groupBy("k").agg(F.sort_array(F.collect_set("t")).alias("counterparts")).where(
        F.size("counterparts") > 1
    ).select(F.lit("source_key").alias("side"), F.col("k").alias("value"), "counterparts")
    unnorm = pairs.select("t", "raw").distinct().groupBy("t").agg(
        F.sort_array(F.collect_set("raw")).alias("counterparts"), F.bool_or(F.col("raw") != F.col("t")).alias("d")
    ).where("d").select(F.lit("unnormalised").alias("side"), F.col("t").alias("value"), "counterparts")
    return by_ticker.unionByName(by_key).unionByName(unnorm)


def unmapped_source_keys(fundamentals: DataFrame, symbols: DataFrame) -> DataFrame:
    """Statement companies whose search term is absent from the ticker map (case-sensitive)."""
    keys = fundamentals.select(source_key_from_date_ticker("date_ticker").alias("source_key"), "date")
    mapped = symbols.select(F.trim("source_key").alias("source_key")).distinct()
    return keys.join(mapped, "source_key", "left_anti").groupBy("source_key").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )


def universe_coverage(fundamentals: DataFrame, tmap: DataFrame, qclose: DataFrame) -> DataFrame:
    """Per statement quarter: companies, those with a ticker, those with a quarter-end close.

    ``tmap`` is the (source_key, ticker) map; ``qclose`` holds (ticker,
    quarter, close) at quarter ends.
    """
    keys = fundamentals.select(
        source_key_from_date_ticker("date_ticker").alias("source_key"), quarter_label("date").alias("quarter")
    ).distinct()
    priced = qclose.where(F.col("close").isNotNull()).select("ticker", "quarter", F.lit(True).alias("priced"))
    rows = keys.join(tmap, "source_key", "left").join(priced, ["ticker", "quarter"], "left")
    return rows.groupBy("quarter").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.count("ticker").alias("n_mapped"),
        F.count(F.when(F.col("priced"), 1)).alias("n_priced"),
    )


def load_reconciliation(pages_side: DataFrame, table_side: DataFrame, tolerance: float = 0.0055) -> DataFrame:
    """Company dates that only one side has, or whose measures differ by more than ``tolerance``.

    ``pages_side`` has the measures in a map ``items``, ``table_side`` in columns; both have one row per
    (source_key, date).  The default tolerance allows for pages that show two decimals.
    """
    pages = pages_side.select("source_key", "date", "items", F.lit(True).alias("_page"))
    table = table_side.select("source_key", "date", *MEASURES, F.lit(True).alias("_loaded"))
    both = pages.join(table, ["source_key", "date"], "full")

    def differs(measure: str):
        shown, held = F.col("items")[measure], F.col(measure)
        return F.coalesce(F.abs(shown - held) > tolerance, shown.isNotNull() | held.isNotNull())

    on_both = F.col("_page") & F.col("_loaded")
    names = F.when(on_both, F.array_compact(F.array(*(F.when(differs(m), F.lit(m)) for m in sorted(MEASURES)))))
    state = F.when(F.col("_loaded").isNull(), "not loaded").when(F.col("_page").isNull(), "no page").when(F.size(names) > 0, "differs")
    rows = both.select("source_key", "date", state.alias("state"), F.coalesce(names, F.array().cast("array<string>")).alias("measures"))
    return rows.where("state is not null")
