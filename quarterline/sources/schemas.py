"""Declared schemas of the input tables; nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# The 38 statement line items of the fundamentals table, in stored column order.
MEASURES = [
    "revenue", "costofgoodssold", "grossprofit", "researchanddevelopmentexpenses",
    "sgandaexpenses", "operatingexpenses", "operatingincome", "pretaxincome", "incometaxes",
    "netincome", "ebitda", "epsearningspershare", "sharesoutstanding", "cashonhand",
    "receivables", "inventory", "totalcurrentassets", "propertyplantandequipment",
    "totalassets", "totalcurrentliabilities", "longtermdebt", "totalliabilities",
    "shareholderequity", "cashflowfromoperatingactivities", "cashflowfrominvestingactivities",
    "cashflowfromfinancialactivities", "currentratio", "longtermdebtcapital", "debtequityratio",
    "grossmargin", "operatingmargin", "netprofitmargin", "roereturnonequity",
    "roareturnonassets", "roireturnoninvestment", "bookvaluepershare",
    "operatingcashflowpershare", "freecashflowpershare",
]



def measures_led_by(first: list[str]) -> list[str]:
    """All measures, the given ones first and the rest in stored order."""
    return list(first) + [m for m in MEASURES if m not in first]


# The four quarterly statements, in the order that decides shared item names.
STATEMENTS = ["financial-statements", "balance-sheet", "cash-flow-statement", "financial-ratios"]

SYMBOLS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("source_key", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("resolved_url", T.StringType()),
])

STATEMENT_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("source_key", T.StringType()),
    T.StructField("statement", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

FUNDAMENTALS = T.StructType(
    [T.StructField("date", T.DateType()), T.StructField("date_ticker", T.StringType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
)

QUOTES = T.StructType([
    T.StructField("quote_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("quoted_at", T.TimestampType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

INDEX_BARS = T.StructType([
    T.StructField("bar_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

BACKTEST_RUNS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("split_kind", T.StringType()),
    T.StructField("shuffle", T.BooleanType()),
    T.StructField("test_size", T.DoubleType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("trees", T.IntegerType()),
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("min_leaf", T.DoubleType()),
    T.StructField("min_split", T.IntegerType()),
    T.StructField("fee", T.DoubleType()),
    T.StructField("tax", T.DoubleType()),
    T.StructField("initial_capital", T.DoubleType()),
    T.StructField("increment", T.DoubleType()),
    T.StructField("threshold", T.DoubleType()),
])

TABLES = {
    "symbols": SYMBOLS,
    "statement_pages": STATEMENT_PAGES,
    "fundamentals": FUNDAMENTALS,
    "quotes": QUOTES,
    "index_bars": INDEX_BARS,
    "backtest_runs": BACKTEST_RUNS,
}
