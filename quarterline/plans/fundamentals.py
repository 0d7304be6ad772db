"""Jobs over the statements table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterline.operators import fundamentals as FU
from quarterline.operators import quality as Q
from quarterline.sources.schemas import measures_led_by
from quarterline.sources.tables import Tables


def fundamentals_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One statements row per company and date, repeats removed, restatements resolved."""
    d = FU.dedup_fundamentals(Tables(spark, data_dir).fundamentals)
    lead = ["revenue", "netincome", "sharesoutstanding", "epsearningspershare"]
    return d.select("source_key", "date", "n_rows", "n_versions", *measures_led_by(lead))


def parse_date_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company, key date, year, quarter and label of every composite statement key."""
    return FU.parse_date_ticker(Tables(spark, data_dir).fundamentals)


def pct_change_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """QoQ and YoY change of every measure per company, one row per measure."""
    return FU.pct_change_long(FU.dedup_fundamentals(Tables(spark, data_dir).fundamentals))


def trailing_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-row sums of EPS, revenue and EBITDA per company."""
    d = FU.dedup_fundamentals(Tables(spark, data_dir).fundamentals)
    return FU.trailing_sum(d, FU.TRAILING).select("source_key", "date", "eps4", "revenue4", "ebitda4")


def impute_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven key measures with missing values derived, carried forward or zeroed."""
    d = FU.dedup_fundamentals(Tables(spark, data_dir).fundamentals)
    targets = [r[0] for r in FU.IMPUTE_RULES]
    return FU.impute_by_entity(d).select("source_key", "date", *targets)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing share per measure and whether it stays under 10 percent."""
    return FU.null_profile(Tables(spark, data_dir).fundamentals)


def fundamentals_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-company profile of repeats, restatements, key mismatches and empty measures."""
    return FU.fundamentals_quality(Tables(spark, data_dir).fundamentals)


def fundamental_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart series of every company's fundamentals as one long table."""
    return FU.fundamental_series(FU.dedup_fundamentals(Tables(spark, data_dir).fundamentals))


def distinct_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct statement quarters with position and count."""
    return FU.distinct_periods(Tables(spark, data_dir).fundamentals)


def unmapped_source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement companies without a price symbol in the ticker map."""
    t = Tables(spark, data_dir)
    return Q.unmapped_source_keys(t.fundamentals, t.symbols)
