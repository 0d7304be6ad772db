"""Operators over the statements table (one wide row per company and period).

Rows arrive dirty: NaN cells, repeated rows and restatements (the same
``date_ticker`` with other values).  ``dedup_fundamentals`` resolves them once
and every feature operator starts from its output.  Per-company windows are
partitioned by ``source_key`` and ordered by ``date``; a company has at most a
few hundred periods, so no window partition grows with the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterline.functions import (
    div,
    is_finite,
    key_date_from_date_ticker,
    nan_to_null,
    quarter_label,
    source_key_from_date_ticker,
)
from quarterline.sources.schemas import MEASURES


def company_window(entity: str = "source_key", order: str = "date") -> Window:
    return Window.partitionBy(entity).orderBy(order)


def prepare_fundamentals(fundamentals: DataFrame) -> DataFrame:
    """Trimmed ``date_ticker``, derived ``source_key`` and NaN measures as NULL."""
    return fundamentals.select(
        source_key_from_date_ticker("date_ticker").alias("source_key"),
        "date",
        F.rtrim("date_ticker").alias("date_ticker"),
        *[nan_to_null(m).alias(m) for m in MEASURES],
    )


def dedup_fundamentals(fundamentals: DataFrame) -> DataFrame:
    """One row per (source_key, date), restatements resolved deterministically.

    Identical rows count once.  Among the distinct rows of a key the kept one
    has the most non-null measures, then the larger revenue, then the larger
    net income; remaining ties fall to the measure values in column order, so
    the choice never depends on row order.  Adds n_rows (input rows of the
    key) and n_versions (its distinct rows).
    """
    prep = prepare_fundamentals(fundamentals)
    cols = ["source_key", "date", "date_ticker", *MEASURES]
    distinct = prep.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    nn = sum(F.when(F.col(m).isNotNull(), 1).otherwise(0) for m in MEASURES)
    rank = F.struct(
        nn.alias("nn"), F.col("revenue").alias("r"), F.col("netincome").alias("ni"),
        *[F.col(m).alias(f"m_{m}") for m in MEASURES], F.col("date_ticker").alias("dt"),
    )
    keep = F.max_by(F.struct(*[F.col(c) for c in ["date_ticker", *MEASURES]]), rank)
    out = distinct.groupBy("source_key", "date").agg(
        F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"), keep.alias("k")
    )
    return out.select(
        "source_key", "date", "n_rows", "n_versions", F.col("k.date_ticker").alias("date_ticker"),
        *[F.col(f"k.{m}").alias(m) for m in MEASURES],
    )


def parse_date_ticker(fundamentals: DataFrame) -> DataFrame:
    """Split the composite key into company and date, with year, quarter and label.

    One row per distinct trimmed ``date_ticker``; ``date_matches`` tells
    whether every row carrying the key has that date in its date column.
    """
    keyed = fundamentals.select(F.rtrim("date_ticker").alias("date_ticker"), "date")
    agg = keyed.groupBy("date_ticker").agg(
        F.bool_and(F.coalesce(F.col("date") == key_date_from_date_ticker("date_ticker"), F.lit(False))).alias(
            "date_matches"
        )
    )
    key_date = key_date_from_date_ticker("date_ticker")
    sk = source_key_from_date_ticker("date_ticker")
    return agg.select(
        "date_ticker",
        sk.alias("source_key"),
        key_date.alias("key_date"),
        F.year(key_date).alias("year"),
        quarter_label(key_date).alias("quarter"),
        F.concat(quarter_label(key_date), F.lit("_"), sk).alias("label"),
        "date_matches",
    )


def pct_change(df: DataFrame, cols: list[str], periods=(1, 4), entity="source_key", order="date",
               names=None) -> DataFrame:
    """Row-offset percentage change after a forward fill, per entity.

    ``x / x[-k] - 1`` with the division rule of :func:`div`; shifts count rows,
    not calendar quarters.  ``names`` maps a period to a column suffix (default
    ``{1: 'qoqpc', 4: 'yoypc'}``).
    """
    names = names or {1: "qoqpc", 4: "yoypc"}
    w = company_window(entity, order)
    fill = w.rowsBetween(Window.unboundedPreceding, 0)
    filled = df.withColumns({f"__ff_{c}": F.last(c, ignorenulls=True).over(fill) for c in cols})
    out = {}
    for c in cols:
        x = F.col(f"__ff_{c}")
        for k in periods:
            out[f"{c}_{names[k]}"] = div(x, F.lag(x, k).over(w)) - F.lit(1.0)
    return filled.withColumns(out).drop(*[f"__ff_{c}" for c in cols])


def pct_change_long(dedup: DataFrame) -> DataFrame:
    """QoQ and YoY change of every measure as one row per (source_key, date, measure)."""
    wide = pct_change(dedup.select("source_key", "date", *MEASURES), MEASURES)
    rows = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"{m}_qoqpc").alias("qoq"), F.col(f"{m}_yoypc").alias("yoy"))
        for m in MEASURES
    ])
    return wide.select("source_key", "date", F.inline(rows))


def trailing_sum(df: DataFrame, cols: dict[str, str], n: int = 4, entity="source_key", order="date") -> DataFrame:
    """Sum over the current and previous n - 1 rows; null unless all n are finite.

    ``cols`` maps an input column to its output name.
    """
    w = company_window(entity, order).rowsBetween(1 - n, 0)
    out = {}
    for c, name in cols.items():
        finite = F.count(F.when(is_finite(c), 1)).over(w)
        out[name] = F.when(finite == n, F.sum(c).over(w))
    return df.withColumns(out)


TRAILING = {"epsearningspershare": "eps4", "revenue": "revenue4", "ebitda": "ebitda4"}


# Imputation rules, applied in this order; each may use earlier results.
# (target, numerator, denominator or None for a plain copy)
IMPUTE_RULES = [
    ("epsearningspershare", "netincome", "sharesoutstanding"),
    ("ebitda", "netincome", None),
    ("grossmargin", "grossprofit", "revenue"),
    ("operatingmargin", "operatingincome", "revenue"),
    ("currentratio", "totalcurrentassets", "totalcurrentliabilities"),
    ("longtermdebt", "totalliabilities", None),
    ("debtequityratio", "longtermdebt", "shareholderequity"),
]


def impute_by_entity(df: DataFrame, rules=IMPUTE_RULES, entity="source_key", order="date") -> DataFrame:
    """Fill missing key measures per company.

    A column null on all of a company's rows takes its fallback (a ratio of
    two measures or a copy of one).  Otherwise nulls take the latest earlier
    non-null value, and 0 when there is none.
    """
    whole = Window.partitionBy(entity)
    running = company_window(entity, order).rowsBetween(Window.unboundedPreceding, 0)
    for target, num, den in rules:
        fallback = F.col(num) if den is None else div(num, den)
        all_null = F.count(target).over(whole) == 0
        filled = F.coalesce(F.last(target, ignorenulls=True).over(running), F.lit(0.0))
        df = df.withColumn(target, F.when(all_null, fallback).otherwise(filled))
    return df


def null_profile(fundamentals: DataFrame, max_share: float = 0.1) -> DataFrame:
    """Missing (null or NaN) and zero counts per measure over all stored rows.

    Without rows the shares are null and no measure is kept.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for m in MEASURES:
        aggs.append(F.count(F.when(F.col(m).isNull() | F.isnan(m), 1)).alias(f"miss_{m}"))
        aggs.append(F.count(F.when(F.col(m) == 0, 1)).alias(f"zero_{m}"))
    wide = fundamentals.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"miss_{m}").alias("n_missing"), F.col(f"zero_{m}").alias("n_zero"))
        for m in MEASURES
    ])
    long = wide.select("n_rows", F.inline(rows))
    share = F.try_divide("n_missing", "n_rows")
    return long.select(
        "measure", "n_rows", "n_missing", "n_zero", share.alias("share"), F.coalesce(share <= F.lit(max_share), F.lit(False)).alias("keep")
    )


def fundamentals_quality(fundamentals: DataFrame) -> DataFrame:
    """Per company: repeated and restated rows, key-date mismatches, measures missing throughout."""
    cols = ["date", "date_ticker", *MEASURES]
    level1 = fundamentals.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    level1 = level1.withColumn("source_key", source_key_from_date_ticker("date_ticker"))
    mismatch = F.coalesce(key_date_from_date_ticker("date_ticker") != F.col("date"), F.lit(True))
    present = {m: F.sum(F.when(F.col(m).isNotNull() & ~F.isnan(m), F.col("copies")).otherwise(0)) for m in MEASURES}
    level2 = level1.groupBy("source_key", "date").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.sum(F.when(mismatch, F.col("copies")).otherwise(0)).alias("n_mismatch"),
        *[v.alias(f"p_{m}") for m, v in present.items()],
    )
    level3 = level2.groupBy("source_key").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_distinct").alias("n_distinct"),
        F.count(F.when(F.col("n_distinct") > 1, 1)).alias("n_restated"),
        F.sum("n_mismatch").alias("n_mismatch"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        *[F.sum(f"p_{m}").alias(f"p_{m}") for m in MEASURES],
    )
    missing = F.sort_array(F.filter(
        F.array(*[F.when(F.col(f"p_{m}") == 0, F.lit(m)) for m in MEASURES]), lambda x: x.isNotNull()
    ))
    return level3.select(
        "source_key",
        F.col("n_rows").cast("long").alias("n_rows"),
        (F.col("n_rows") - F.col("n_distinct")).cast("long").alias("n_repeats"),
        F.col("n_restated").cast("long").alias("n_restated"),
        F.col("n_mismatch").cast("long").alias("n_mismatch"),
        missing.alias("missing_measures"),
        "first_date",
        "last_date",
    )


# Chart series kept as stored, then the rescaled ones.
SERIES_AS_STORED = [
    "revenue", "grossprofit", "netincome", "ebitda", "cashonhand", "longtermdebt",
    "cashflowfromoperatingactivities", "cashflowfrominvestingactivities", "totalassets",
    "shareholderequity", "totalliabilities", "totalcurrentassets", "totalcurrentliabilities",
    "currentratio", "epsearningspershare", "debtequityratio", "sharesoutstanding",
]


def fundamental_series(dedup: DataFrame) -> DataFrame:
    """The chart series of each company as one long table of non-null values.

    Free cash flow is per-share FCF x shares / 1000; ROE, ROA and ROI are
    divided by 10000.
    """
    series = [F.struct(F.lit(s).alias("series"), F.col(s).alias("value")) for s in SERIES_AS_STORED]
    series.append(F.struct(F.lit("fcf").alias("series"),
                           (F.col("freecashflowpershare") * F.col("sharesoutstanding") / 1000).alias("value")))
    for name, col in [("roe", "roereturnonequity"), ("roa", "roareturnonassets"), ("roi", "roireturnoninvestment")]:
        series.append(F.struct(F.lit(name).alias("series"), (F.col(col) / 10000).alias("value")))
    return dedup.select("source_key", "date", F.inline(F.array(*series))).where(F.col("value").isNotNull())


def distinct_periods(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Distinct quarters in ascending order with 0-based position, count and rows.

    The per-quarter table is bounded by the time span, so the global ordering
    window at the end runs over a handful of rows.
    """
    per_q = df.groupBy(quarter_label(date_col).alias("quarter")).agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.orderBy("quarter")
    return per_q.select(
        "quarter",
        (F.row_number().over(w) - 1).cast("int").alias("position"),
        F.count(F.lit(1)).over(Window.partitionBy()).cast("int").alias("n_quarters"),
        "n_rows",
    )
