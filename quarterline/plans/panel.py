"""Jobs that build and use the quarterly panel and the key-statistics table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterline.functions import is_finite, nan_to_null
from quarterline.operators import features as FE
from quarterline.operators import fundamentals as FU
from quarterline.operators import panel as PN
from quarterline.operators import prices as P
from quarterline.operators import quality as Q
from quarterline.operators.quantiles import exact_quantiles
from quarterline.session import materialize, work_dir
from quarterline.sources import sinks
from quarterline.sources.tables import Tables


class PanelInputs:
    """The shared lazy building blocks of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, threshold: float = 0.1):
        self.t = Tables(spark, data_dir)
        self.dedup = materialize(FU.dedup_fundamentals(self.t.fundamentals))
        # One pass over the raw feed; every later step reads the stored daily closes.
        self.daily = materialize(P.daily_closes(self.t.quotes))
        self.calendar = P.trading_calendar(self.daily)
        self.panel = PN.panel_from_parts(
            self.dedup, PN.ticker_map(self.t.symbols), self.daily, self.calendar, self.t.index_bars, threshold
        )

    def priced(self) -> DataFrame:
        return self.panel.where(F.col("ticker").isNotNull())

    def with_measures(self) -> DataFrame:
        """Priced panel rows with the deduplicated measures and trailing sums."""
        trailing = FU.trailing_sum(self.dedup, FU.TRAILING)
        return self.priced().join(trailing.drop("date_ticker", "n_rows", "n_versions"), ["source_key", "date"], "left")

    def keystats(self, once_per: str = "source_key") -> DataFrame:
        flags = FE.trend_flags(P.forward_filled_prices(self.daily, self.calendar))
        return FE.keystats(self.panel, self.dedup, flags, once_per)


def build_quarterly_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          threshold: float = 0.1) -> DataFrame:
    """Build the panel, write it with the report of unpriced tickers, and return the stored panel."""
    out_dir = out_dir or work_dir(spark, "build_quarterly_panel")
    inputs = PanelInputs(spark, data_dir, threshold)
    sinks.overwrite_parquet(Q.missing_entities(inputs.t.symbols, inputs.t.quotes), f"{out_dir}/missing_tickers")
    sinks.overwrite_parquet(inputs.panel, f"{out_dir}/panel")
    return spark.read.parquet(f"{out_dir}/panel")


def build_keystats(spark: SparkSession, data_dir: str, out_dir: str | None = None, cutoff: str = "2023-09-30",
                   threshold: float = 0.1) -> DataFrame:
    """Build the key-statistics table and write it split at the training cutoff.

    Returns both samples read back, with ``in_sample`` telling the side.
    """
    out_dir = out_dir or work_dir(spark, "build_keystats")
    ks = PanelInputs(spark, data_dir, threshold).keystats()
    ks = PN.cutoff_split(ks, cutoff)
    sinks.overwrite_parquet(ks, f"{out_dir}/keystats", partition_by=["in_sample"])
    return spark.read.schema(ks.schema).parquet(f"{out_dir}/keystats")


def training_labels(spark: SparkSession, data_dir: str, threshold: float = 0.1) -> DataFrame:
    """Inclusive outperformance label of every priced company quarter."""
    labels = PN.training_labels(PanelInputs(spark, data_dir).panel, threshold)
    return labels.select("source_key", "date", "ticker", "excess_pts", "label")


def cutoff_split(spark: SparkSession, data_dir: str, cutoff: str = "2023-09-30",
                 out_dir: str | None = None) -> DataFrame:
    """Priced panel rows split at the cutoff; both samples are written as tables."""
    out_dir = out_dir or work_dir(spark, "cutoff_split")
    rows = PN.cutoff_split(PanelInputs(spark, data_dir).priced(), cutoff)
    rows.where("in_sample").drop("in_sample").write.mode("overwrite").parquet(f"{out_dir}/in_sample")
    rows.where("not in_sample").drop("in_sample").write.mode("overwrite").parquet(f"{out_dir}/out_of_sample")
    ins = spark.read.parquet(f"{out_dir}/in_sample").select("source_key", "date", F.lit(True).alias("in_sample"))
    oos = spark.read.parquet(f"{out_dir}/out_of_sample").select("source_key", "date", F.lit(False).alias("in_sample"))
    return ins.unionByName(oos)


def _labelled(spark, data_dir, threshold=0.1):
    labels = PN.training_labels(PanelInputs(spark, data_dir).panel, threshold)
    return labels.where(F.col("excess_pts").isNotNull())


def chronological_split(spark: SparkSession, data_dir: str, test_size: float = 0.2) -> DataFrame:
    """Labelled rows split by quarter position, earliest quarters training."""
    rows = PN.chronological_split(_labelled(spark, data_dir), test_size)
    return rows.select("source_key", "date", "quarter", "is_train")


def random_split(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 137) -> DataFrame:
    """Labelled rows split at row level by a seeded hash of the key."""
    return PN.random_split(_labelled(spark, data_dir), test_size, seed).select("source_key", "date", "is_test")


def valuation_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market value, enterprise value and trailing multiples of every priced company quarter."""
    rows = FE.valuation_ratios(PanelInputs(spark, data_dir).with_measures())
    return rows.select(
        "source_key", "date", "ticker", "market_cap", "enterprise_value", "trailing_pe", "trailing_pe_capped",
        "price_sales", "price_book", "ev_revenue", "ev_ebitda", "revenue_per_share",
    )


def graham_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graham number from trailing EPS and book value, and its ratio to the quarter-end close."""
    rows = FE.graham_number(PanelInputs(spark, data_dir).with_measures())
    return rows.select("source_key", "date", "graham", "graham_to_price")


CLEAN_CHECKED = [
    "close", "close_yoypc", "sp500_yoypc", "market_cap", "trailing_pe", "price_sales", "price_book",
    "ev_revenue", "ev_ebitda", "revenue_per_share", "graham_to_price",
]


def clean_model_rows(spark: SparkSession, data_dir: str, threshold: float = 0.1) -> DataFrame:
    """Priced rows with complete valuation features, infinities zeroed and extreme P/E zeroed."""
    inputs = PanelInputs(spark, data_dir)
    rows = FE.graham_number(FE.valuation_ratios(inputs.with_measures()))
    rows = PN.training_labels(rows, threshold)
    cleaned = FE.clean_model_rows(rows, CLEAN_CHECKED)
    return cleaned.select("source_key", "date", *CLEAN_CHECKED, "label")


def universe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per statement quarter: companies, mapped companies, priced companies."""
    t = Tables(spark, data_dir)
    qclose = P.quarter_end_closes(P.stored_daily_closes(t.quotes)).select("ticker", "quarter", "close")
    return Q.universe_coverage(t.fundamentals, PN.ticker_map(t.symbols), qclose)


def approx_return_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per quarter, approximate quartiles of finite one-year forward returns (Greenwald-Khanna sketch)."""
    rows = PanelInputs(spark, data_dir).panel.where(is_finite("close_yoypc"))
    q = F.percentile_approx("close_yoypc", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("quarter").agg(q.alias("q"), F.count(F.lit(1)).alias("n")).select(
        "quarter", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "n"
    )


def sector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector and statement quarter: companies with statements, a ticker, a quarter-end close and a label.

    The sector of a company is the smallest sector listed for its search
    term; companies without a listing fall under a null sector.
    """
    inputs = PanelInputs(spark, data_dir)
    sectors = inputs.t.symbols.groupBy(F.trim("source_key").alias("source_key")).agg(F.min("sector").alias("sector"))
    rows = inputs.panel.join(sectors, "source_key", "left")
    return rows.groupBy("sector", "quarter").agg(
        F.countDistinct("source_key").alias("n_companies"),
        F.countDistinct(F.when(F.col("ticker").isNotNull(), F.col("source_key"))).alias("n_mapped"),
        F.countDistinct(F.when(F.col("close").isNotNull(), F.col("source_key"))).alias("n_priced"),
        F.countDistinct(F.when(F.col("close_yoypc").isNotNull() & F.col("sp500_yoypc").isNotNull(),
                               F.col("source_key"))).alias("n_labelled"),
    )


def feature_drift(spark: SparkSession, data_dir: str, cutoff_quarter: str = "2023Q3") -> DataFrame:
    """Count, mean and quartiles of each of the 47 key statistics per quarter.

    Infinities count as 0 and missing values not at all.  ``is_train`` marks quarters up to the cutoff.
    """
    ks = PanelInputs(spark, data_dir).keystats("ticker")
    value = lambda c: F.when(c.isNotNull() & ~is_finite(c) & ~F.isnan(c), 0.0).otherwise(nan_to_null(c))
    pairs = F.array(*(F.struct(F.lit(f).alias("feature"), value(F.col(f).cast("double")).alias("value")) for f in FE.FEATURES))
    long = materialize(ks.select("quarter", F.inline(pairs)))
    keys = ["feature", "quarter"]
    quartiles = exact_quantiles(long, keys, "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    counts = long.groupBy(*keys).agg(F.count("value").alias("n"), F.avg("value").alias("mean"))
    return counts.join(quartiles, keys, "left").select(
        *keys, (F.col("quarter") <= cutoff_quarter).alias("is_train"), "n", "mean", "q25", "q50", "q75")
