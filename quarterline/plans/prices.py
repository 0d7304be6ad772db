"""Jobs over the price feed and the benchmark bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterline.operators import prices as P
from quarterline.operators import quality as Q
from quarterline.session import work_dir
from quarterline.sources.tables import Tables


def price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily closes on the shared trading calendar, gaps kept as nulls."""
    t = Tables(spark, data_dir)
    return P.price_grid(P.stored_daily_closes(t.quotes))


def forward_fill_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily closes with each gap carried from the ticker's last close."""
    t = Tables(spark, data_dir)
    return P.forward_filled_prices(P.stored_daily_closes(t.quotes))


def quarter_end_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-filled close of every ticker and the benchmark closes at each quarter end."""
    t = Tables(spark, data_dir)
    return P.quarter_end_prices(P.stored_daily_closes(t.quotes), t.index_bars)


def moving_average_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """15/50/200-day moving averages at quarter ends and the five trend flags."""
    t = Tables(spark, data_dir)
    return P.moving_average_flags(P.forward_filled_prices(P.stored_daily_closes(t.quotes)))


def price_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per date, one forward-filled adjusted-close column per priced ticker."""
    t = Tables(spark, data_dir)
    return P.price_matrix(P.forward_filled_prices(P.stored_daily_closes(t.quotes)))


def missing_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested tickers of the ticker map without any usable price."""
    t = Tables(spark, data_dir)
    return Q.missing_entities(t.symbols, t.quotes)


def quote_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-ticker profile of the raw price feed."""
    return Q.quote_quality_audit(Tables(spark, data_dir).quotes)


def index_bar_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Benchmark days that break a bar rule; their rows are quarantined apart from the clean bars."""
    out_dir = out_dir or work_dir(spark, "index_bar_validation")
    bars = Tables(spark, data_dir).index_bars
    clean, quarantined = Q.split_index_bars(bars)
    clean.write.mode("overwrite").parquet(f"{out_dir}/clean_bars")
    quarantined.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return Q.index_bar_violations(bars)


def approx_distinct_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quarter, how many distinct tickers printed prices, and the row count."""
    return Q.distinct_tickers(Tables(spark, data_dir).quotes)


def symbol_map_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search terms and tickers with more than one counterpart, and unnormalised tickers."""
    return Q.symbol_map_conflicts(Tables(spark, data_dir).symbols)
