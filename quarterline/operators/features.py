"""Valuation, trend and growth features, the key-statistics table and model-row cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterline.functions import INF, NEG_INF, div, nan_to_null
from quarterline.operators import fundamentals as FU
from quarterline.operators import prices as P
from quarterline.sources.schemas import MEASURES


def market_values(df: DataFrame, statement_unit: float = 1.0) -> DataFrame:
    """Market cap = shares x close x 1e6; EV = cap + liabilities - cash.

    Liabilities and cash are added as stored (times ``statement_unit``, 1 by
    default), although shares and revenue are in millions: the mixed units are
    part of the feature definition.
    """
    cap = F.col("sharesoutstanding") * F.col("close") * F.lit(1e6)
    ev = cap + (F.col("totalliabilities") - F.col("cashonhand")) * F.lit(statement_unit)
    return df.withColumns({"market_cap": cap}).withColumn("enterprise_value", ev)


def valuation_ratios(df: DataFrame, pe_bound: float = 10000.0) -> DataFrame:
    """Trailing multiples from the four-quarter sums eps4, revenue4, ebitda4."""
    df = market_values(df)
    pe = div("close", "eps4")
    return df.withColumns({
        "trailing_pe": pe,
        "trailing_pe_capped": F.when(F.abs(pe) > F.lit(pe_bound), F.lit(0.0)).otherwise(pe),
        "price_sales": div("market_cap", "revenue4") / F.lit(1e6),
        "price_book": div("close", "bookvaluepershare"),
        "ev_revenue": div("enterprise_value", "revenue4") / F.lit(1e6),
        "ev_ebitda": div("enterprise_value", "ebitda4") / F.lit(1e6),
        "revenue_per_share": div("revenue", "sharesoutstanding"),
    })


def graham_number(df: DataFrame) -> DataFrame:
    """sqrt(22.5 x eps4 x book value per share) when both are positive, else 0; and its ratio to close."""
    ok = (F.col("eps4") > 0) & (F.col("bookvaluepershare") > 0)
    g = F.when(ok, F.sqrt(F.lit(22.5) * F.col("eps4") * F.col("bookvaluepershare"))).otherwise(F.lit(0.0))
    df = df.withColumn("graham", g)
    return df.withColumn("graham_to_price", F.when(F.col("graham") > 0, div("graham", "close")).otherwise(F.lit(0.0)))


# Measures whose level, QoQ and YoY changes enter the feature table.
LEVEL_QOQ_YOY = [
    "epsearningspershare", "debtequityratio", "currentratio", "bookvaluepershare",
    "operatingcashflowpershare", "freecashflowpershare",
]
LEVEL_YOY = ["grossmargin", "netprofitmargin", "cashonhand", "totalliabilities"]
QOQ_YOY = ["revenue", "sharesoutstanding"]
TREND_FLAGS = ["close_ab_15", "close_ab_50", "close_ab_200", "ab_15_50", "ab_50_200"]

# The 47 model features of the key-statistics table, in table order.
FEATURES = [
    "market_cap", "trailing_pe", "price_sales", "price_book", "ev_revenue", "ev_ebitda",
    "grossmargin", "grossmargin_yoypc", "netprofitmargin", "netprofitmargin_yoypc",
    "operatingmargin", "roareturnonassets", "roereturnonequity", "roireturnoninvestment",
    "revenue_per_share", "revenue_qoqpc", "revenue_yoypc",
    "epsearningspershare", "epsearningspershare_qoqpc", "epsearningspershare_yoypc",
    "cashonhand", "cashonhand_yoypc", "totalliabilities", "totalliabilities_yoypc",
    "debtequityratio", "debtequityratio_qoqpc", "debtequityratio_yoypc",
    "currentratio", "currentratio_qoqpc", "currentratio_yoypc",
    "bookvaluepershare", "bookvaluepershare_qoqpc", "bookvaluepershare_yoypc",
    "operatingcashflowpershare", "freecashflowpershare",
    "operatingcashflowpershare_qoqpc", "freecashflowpershare_qoqpc",
    "operatingcashflowpershare_yoypc", "freecashflowpershare_yoypc",
    "sharesoutstanding_qoqpc", "sharesoutstanding_yoypc",
    "close_ab_15", "close_ab_50", "close_ab_200", "ab_15_50", "ab_50_200",
    "graham_to_price",
]

# Default feature lists of the backtest and of the picks job.
BACKTEST_FEATURES = [
    "debtequityratio", "price_book", "revenue_per_share", "currentratio", "cashonhand",
    "bookvaluepershare", "totalliabilities", "market_cap",
]
PREDICTION_FEATURES = [
    "debtequityratio", "price_book", "revenue_per_share", "currentratio", "cashonhand",
    "bookvaluepershare", "totalliabilities", "cashonhand_yoypc", "grossmargin",
]

KEY_COLUMNS = ["source_key", "date", "year", "quarter", "ticker", "close", "close_yoypc", "sp500", "sp500_yoypc"]


def trend_flags(filled_prices: DataFrame) -> DataFrame:
    """The five trend flags per ticker and quarter, from forward-filled daily prices."""
    return P.moving_average_flags(filled_prices).select("ticker", "quarter", *TREND_FLAGS)


def keystats(panel: DataFrame, dedup: DataFrame, flags: DataFrame, once_per: str = "source_key") -> DataFrame:
    """The key-statistics table: keys, targets and the 47 features per company quarter.

    Key measures are imputed per company first; growth rates, trailing sums
    and multiples are computed from the imputed values; moving-average flags
    are those of :func:`trend_flags`, 0 where missing.  Where two
    statement dates of a company (or, with ``once_per``, of a ticker) fall in one
    calendar quarter, the earlier one is kept.
    """
    imputed = FU.impute_by_entity(dedup.select("source_key", "date", *MEASURES))
    growth_cols = sorted(set(LEVEL_QOQ_YOY + QOQ_YOY) | set(LEVEL_YOY))
    grown = FU.pct_change(imputed, growth_cols)
    grown = FU.trailing_sum(grown, FU.TRAILING)
    rows = panel.where(F.col("ticker").isNotNull()).join(grown, ["source_key", "date"], "inner")
    rows = graham_number(valuation_ratios(rows))
    rows = rows.join(flags, ["ticker", "quarter"], "left").fillna(0, subset=TREND_FLAGS)
    first_in_q = Window.partitionBy(once_per, "quarter").orderBy("date", "source_key")
    rows = rows.withColumn("_rn", F.row_number().over(first_in_q)).where("_rn = 1").drop("_rn")
    out = [F.col(c) for c in KEY_COLUMNS]
    for f in FEATURES:
        c = F.col(f)
        out.append((c if f in TREND_FLAGS else nan_to_null(c.cast("double"))).alias(f))
    return rows.select(*out)


def select_features(df: DataFrame, include: list[str] | None = None, exclude: list[str] | None = None,
                    keys: list[str] = KEY_COLUMNS) -> DataFrame:
    """Keys plus a feature list (all 47 by default), or all features but a deny list."""
    feats = list(include) if include else list(FEATURES)
    if exclude:
        feats = [f for f in feats if f not in set(exclude)]
    return df.select(*[k for k in keys if k in df.columns], *feats)


def zero_outliers(df: DataFrame, col: str = "trailing_pe", bound: float = 10000.0) -> DataFrame:
    """Values strictly beyond +-bound become 0 (they are not clipped)."""
    return df.withColumn(col, F.when(F.abs(col) > F.lit(bound), F.lit(0.0)).otherwise(F.col(col)))


def clean_model_rows(df: DataFrame, check_cols: list[str], pe_col: str | None = "trailing_pe",
                     pe_bound: float = 10000.0) -> DataFrame:
    """Drop rows with any null (or NaN) checked column, zero +-inf, then zero extreme P/E.

    The P/E value beyond +-bound becomes 0; it is not clipped.
    """
    doubles = {c for c, t in df.dtypes if t in ("double", "float")} & set(check_cols)
    ok = None
    for c in check_cols:
        cond = F.col(c).isNotNull() & ~F.isnan(c) if c in doubles else F.col(c).isNotNull()
        ok = cond if ok is None else ok & cond
    kept = df.where(ok)
    kept = kept.withColumns({
        c: F.when((F.col(c) == F.lit(INF)) | (F.col(c) == F.lit(NEG_INF)), F.lit(0.0)).otherwise(F.col(c))
        for c in doubles
    })
    if pe_col is not None and pe_col in df.columns:
        kept = zero_outliers(kept, pe_col, pe_bound)
    return kept


def label_rows(df: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Inclusive training label on returns scaled to points."""
    if threshold < 0:
        raise ValueError("threshold must not be negative")
    excess = F.lit(100.0) * F.col("close_yoypc") - F.lit(100.0) * F.col("sp500_yoypc")
    return df.withColumn("label", F.coalesce(nan_to_null(excess) >= F.lit(100.0 * threshold), F.lit(False)))


def model_rows(ks: DataFrame, threshold: float = 0.1, pe_bound: float | None = 10000.0) -> DataFrame:
    """Key statistics usable for training: complete rows, infinities zeroed, P/E beyond the bound zeroed, labelled."""
    cleaned = clean_model_rows(ks, [c for c in ks.columns if c not in ("source_key",)],
                               "trailing_pe" if pe_bound is not None else None, pe_bound or 0.0)
    return label_rows(cleaned, threshold)


def scoring_rows(ks: DataFrame, quarters=None, threshold: float = 0.1) -> DataFrame:
    """Rows of chosen quarters prepared for scoring: forward returns zeroed so they survive cleaning."""
    rows = ks if quarters is None else ks.where(F.col("quarter").isin(list(quarters)))
    rows = rows.withColumns({"close_yoypc": F.lit(0.0), "sp500_yoypc": F.lit(0.0)})
    return model_rows(rows, threshold)


def with_candidates(ks: DataFrame, features: list[str] = BACKTEST_FEATURES, lags: tuple[int, ...] = (1, 4)) -> tuple[DataFrame, dict[str, list[str]]]:
    """Adds each feature's values of earlier rows and the year's place in the US presidential cycle.

    Lags count a ticker's rows in date order.  ``cycle`` is 0 in election years.  Also returns the
    columns to add to the features for each candidate set.
    """
    w = Window.partitionBy("ticker").orderBy("date", "source_key")
    lagged = {f"{f}_lag{n}": F.lag(f, n).over(w) for n in lags for f in features}
    sets = {"none": [], "lags": [*lagged], "cycle": ["cycle"], "both": [*lagged, "cycle"]}
    return ks.withColumns({**lagged, "cycle": F.year("date") % 4}), sets
