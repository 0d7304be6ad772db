"""Each job with a DuckDB statement is compared with that statement over the same tables."""

import os

import duckdb
import pytest

import brute
from quarterline.plans import evaluation, fundamentals, modeling, panel, prices, statements
from quarterline.plans.oracles import ORACLE_SQL

TABLES = ["symbols", "statement_pages", "fundamentals", "quotes", "index_bars", "backtest_runs"]
JOBS = {}
for mod in (prices, panel, fundamentals, statements, evaluation, modeling):
    for name in ORACLE_SQL:
        if hasattr(mod, name) and name not in JOBS:
            JOBS[name] = getattr(mod, name)

KEYS = {
    "price_grid": ["ticker", "date"], "forward_fill_prices": ["ticker", "date"],
    "quarter_end_prices": ["ticker", "quarter"], "missing_entities": ["ticker"],
    "quote_quality_audit": ["ticker"], "index_bar_validation": ["bar_date"],
    "build_quarterly_panel": ["source_key", "date"], "training_labels": ["source_key", "date"],
    "cutoff_split": ["source_key", "date"], "null_profile": ["measure"], "distinct_periods": ["quarter"],
    "unmapped_source_keys": ["source_key"], "parse_date_ticker": ["date_ticker"],
    "statement_urls": ["source_key", "statement"], "page_status": ["source_key"],
    "approx_distinct_tickers": ["quarter"], "symbol_map_conflicts": ["side", "value"],
}


def duck(data_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(sql).df()


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_job_matches_its_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    got = JOBS[name](spark, data_dir).toPandas()
    want = duck(data_dir, ORACLE_SQL[name])
    assert list(got.columns) == list(want.columns)
    key = KEYS[name]
    for k in key:
        if k.endswith("date") or k.endswith("_day"):
            got[k] = got[k].astype(str)
            want[k] = want[k].astype(str).str[:10]
    for c in got.columns:
        if c not in key and (c.endswith("date") or c.endswith("_day") or c == "qend"):
            got[c] = got[c].astype(str)
            want[c] = want[c].astype(str).str[:10].replace({"NaT": "None"})
            got[c] = got[c].replace({"NaT": "None"})
    for c in got.columns:
        if len(got) and not isinstance(got[c].iloc[0], (str, bytes)) and hasattr(got[c].iloc[0], "__len__"):
            got[c] = got[c].map(lambda a: ",".join(a))
            want[c] = want[c].map(lambda a: ",".join(a))
    brute.assert_same(got, want, key)
