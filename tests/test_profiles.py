import numpy as np
import pandas as pd
import pytest

import brute
from quarterline.plans import fundamentals as FP
from quarterline.plans import panel as PL
from quarterline.plans import prices as PP


@pytest.fixture(params=["sf01", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_fundamentals_quality_matches_bruteforce(spark, data_dir):
    f = brute.load(data_dir, "fundamentals")
    ms = brute.measures(f)
    f["source_key"] = brute.source_key(f["date_ticker"])
    rows = []
    for k, g in f.groupby("source_key"):
        filled = g[["date", "date_ticker"] + ms].astype(object).where(g[["date", "date_ticker"] + ms].notna(), "NA")
        distinct = filled.drop_duplicates()
        key_date = pd.to_datetime(g["date_ticker"].str.rstrip(" ").str[-10:], errors="coerce").dt.date
        restated = sum(1 for _, dg in filled.groupby("date") if len(dg.drop_duplicates()) > 1)
        missing = sorted(m for m in ms if g[m].isna().all())
        rows.append({"source_key": k, "n_rows": len(g), "n_repeats": len(g) - len(distinct), "n_restated": restated,
                     "n_mismatch": int((key_date != g["date"]).sum()), "missing_measures": ",".join(missing),
                     "first_date": g["date"].min(), "last_date": g["date"].max()})
    want = pd.DataFrame(rows)
    got = FP.fundamentals_quality(spark, data_dir).toPandas()
    got["missing_measures"] = got["missing_measures"].map(lambda a: ",".join(a))
    brute.assert_same(got, want, ["source_key"])


def test_universe_coverage_matches_bruteforce(spark, data_dir):
    f = brute.load(data_dir, "fundamentals")
    keys = pd.DataFrame({"source_key": brute.source_key(f["date_ticker"]), "quarter": brute.quarter(f["date"]).values})
    keys = keys.drop_duplicates().merge(brute.ticker_map(brute.load(data_dir, "symbols")), on="source_key", how="left")
    qe = brute.quarter_ends(brute.daily_closes(brute.load(data_dir, "quotes")), brute.load(data_dir, "index_bars"))
    priced = qe[qe["close"].notna()][["ticker", "quarter"]].assign(p=True)
    keys = keys.merge(priced, on=["ticker", "quarter"], how="left")
    want = keys.groupby("quarter").agg(n_keys=("source_key", "size"), n_mapped=("ticker", "count"),
                                       n_priced=("p", "count")).reset_index()
    brute.assert_same(PL.universe_coverage(spark, data_dir).toPandas(), want, ["quarter"])


def test_symbol_map_conflicts_matches_bruteforce(spark, data_dir):
    s = brute.load(data_dir, "symbols")
    s = s.assign(t=s["ticker"].str.strip().str.upper(), k=s["source_key"].str.strip())
    norm = s[["t", "k"]].drop_duplicates()
    rows = []
    for t, g in norm.groupby("t"):
        if g["k"].nunique() > 1:
            rows.append(("ticker", t, ",".join(sorted(g["k"].unique()))))
    for k, g in norm.groupby("k"):
        if g["t"].nunique() > 1:
            rows.append(("source_key", k, ",".join(sorted(g["t"].unique()))))
    for t, g in s.groupby("t"):
        if (g["ticker"] != t).any():
            rows.append(("unnormalised", t, ",".join(sorted(g["ticker"].unique()))))
    want = pd.DataFrame(rows, columns=["side", "value", "counterparts"])
    got = PP.symbol_map_conflicts(spark, data_dir).toPandas()
    got["counterparts"] = got["counterparts"].map(lambda a: ",".join(a))
    brute.assert_same(got, want, ["side", "value"])


def _div(a, b):
    out = []
    for x, y in zip(a, b):
        if pd.isna(x) or pd.isna(y):
            out.append(np.nan)
        elif y == 0:
            out.append(np.nan if x == 0 else np.copysign(np.inf, x))
        else:
            out.append(x / y)
    return np.array(out, dtype=float)


def test_valuation_ratios_match_bruteforce(spark, data_dir):
    p = brute.panel(data_dir)
    p = p[p["ticker"].notna()]
    d = brute.dedup(brute.load(data_dir, "fundamentals")).sort_values(["source_key", "date"])
    for col, name in [("epsearningspershare", "eps4"), ("revenue", "revenue4"), ("ebitda", "ebitda4")]:
        finite = d[col].replace([np.inf, -np.inf], np.nan)
        s = finite.groupby(d["source_key"]).rolling(4, min_periods=4).sum().reset_index(level=0, drop=True)
        d[name] = s
    m = p.merge(d, on=["source_key", "date"], how="left")
    cap = m["sharesoutstanding"] * m["close"] * 1e6
    ev = cap + m["totalliabilities"] - m["cashonhand"]
    pe = _div(m["close"], m["eps4"])
    want = pd.DataFrame({
        "source_key": m["source_key"], "date": m["date"], "ticker": m["ticker"], "market_cap": cap,
        "enterprise_value": ev, "trailing_pe": pe, "trailing_pe_capped": np.where(np.abs(pe) > 10000, 0.0, pe),
        "price_sales": _div(cap, m["revenue4"]) / 1e6, "price_book": _div(m["close"], m["bookvaluepershare"]),
        "ev_revenue": _div(ev, m["revenue4"]) / 1e6, "ev_ebitda": _div(ev, m["ebitda4"]) / 1e6,
        "revenue_per_share": _div(m["revenue"], m["sharesoutstanding"]),
    })
    got = PL.valuation_ratios(spark, data_dir).toPandas()
    brute.assert_same(got, want, ["source_key", "date"], rtol=1e-9)


def test_distinct_tickers_exact_for_small_counts(spark, data_dir):
    q = brute.load(data_dir, "quotes")
    q["quarter"] = brute.quarter(brute.utc_day(q["quoted_at"])).values
    want = q.groupby("quarter").agg(n_tickers=("ticker", "nunique"), n_rows=("ticker", "size")).reset_index()
    brute.assert_same(PP.approx_distinct_tickers(spark, data_dir).toPandas(), want, ["quarter"])



def test_sector_coverage_matches_bruteforce(spark, data_dir):
    p = brute.panel(data_dir)
    sym = brute.load(data_dir, "symbols")
    sec = sym.assign(source_key=sym["source_key"].str.strip()).groupby("source_key")["sector"].min().reset_index()
    p = p.merge(sec, on="source_key", how="left")
    p["sector"] = p["sector"].fillna("<none>")
    rows = []
    for (s, q), g in p.groupby(["sector", "quarter"]):
        rows.append({"sector": s, "quarter": q, "n_companies": g["source_key"].nunique(),
                     "n_mapped": g[g["ticker"].notna()]["source_key"].nunique(),
                     "n_priced": g[g["close"].notna()]["source_key"].nunique(),
                     "n_labelled": g[g["close_yoypc"].notna() & g["sp500_yoypc"].notna()]["source_key"].nunique()})
    want = pd.DataFrame(rows)
    got = PL.sector_coverage(spark, data_dir).toPandas()
    got["sector"] = got["sector"].fillna("<none>")
    brute.assert_same(got, want, ["sector", "quarter"])
