"""Plain pandas versions of the jobs, written independently, for comparison in tests."""

import math
import os

import numpy as np
import pandas as pd

MEASURE_COUNT = 38


def load(data_dir, name):
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


def utc_day(ts):
    return pd.to_datetime(ts, utc=True).dt.tz_convert("UTC").dt.date


def quarter(d):
    d = pd.to_datetime(pd.Series(d))
    return d.dt.year.astype(str) + "Q" + ((d.dt.month - 1) // 3 + 1).astype(str)


def daily_closes(quotes):
    q = quotes[quotes["adj_close"].notna()].copy()
    q["date"] = utc_day(q["quoted_at"])
    q = q.sort_values(["ticker", "date", "quoted_at", "loaded_at", "quote_id"])
    best = q.groupby(["ticker", "date"], sort=False).tail(1)
    return best[["ticker", "date", "adj_close"]].rename(columns={"adj_close": "close"}).reset_index(drop=True)


def grid(daily):
    cal = sorted(daily["date"].unique())
    tickers = sorted(daily["ticker"].unique())
    idx = pd.MultiIndex.from_product([tickers, cal], names=["ticker", "date"])
    g = daily.set_index(["ticker", "date"])["close"].reindex(idx).reset_index()
    return g


def forward_filled(daily):
    g = grid(daily)
    g["filled_close"] = g.groupby("ticker")["close"].ffill()
    g["filled"] = g["close"].isna() & g["filled_close"].notna()
    return g.drop(columns="close").rename(columns={"filled_close": "close"})[["ticker", "date", "close", "filled"]]


def quarter_ends(daily, index_bars):
    ff = forward_filled(daily)
    ff["quarter"] = quarter(ff["date"]).values
    cal = pd.DataFrame({"date": sorted(daily["date"].unique())})
    cal["quarter"] = quarter(cal["date"]).values
    qend = cal.groupby("quarter")["date"].max().rename("qend").reset_index()
    out = ff.merge(qend, left_on=["quarter", "date"], right_on=["quarter", "qend"])[["ticker", "quarter", "qend", "close"]]
    idx = index_bars.groupby("bar_date").agg(sp500_adj=("adj_close", "max"), sp500_close=("close", "max")).reset_index()
    out = out.merge(idx, left_on="qend", right_on="bar_date", how="left").drop(columns="bar_date")
    return out


def source_key(date_ticker):
    s = date_ticker.str.rstrip(" ")
    return s.str[:-11]


def measures(f):
    return [c for c in f.columns if c not in ("date", "date_ticker")]


def dedup(f):
    f = f.copy()
    ms = measures(f)
    f["date_ticker"] = f["date_ticker"].str.rstrip(" ")
    f["source_key"] = source_key(f["date_ticker"])
    f[ms] = f[ms].astype(float)
    rows = []
    for (k, d), g in f.groupby(["source_key", "date"], sort=False):
        distinct = g.drop_duplicates(subset=["date_ticker"] + ms)
        best = None
        for _, r in distinct.iterrows():
            nn = int(r[ms].notna().sum())
            key = (nn, -math.inf if pd.isna(r["revenue"]) else r["revenue"],
                   -math.inf if pd.isna(r["netincome"]) else r["netincome"])
            if best is None or key > best[0]:
                best = (key, r)
        r = best[1]
        rows.append({"source_key": k, "date": d, "n_rows": len(g), "n_versions": len(distinct),
                     **{m: r[m] for m in ms}})
    return pd.DataFrame(rows)


def ticker_map(symbols):
    s = pd.DataFrame({"source_key": symbols["source_key"].str.strip(), "ticker": symbols["ticker"].str.strip().str.upper()})
    return s.groupby("source_key")["ticker"].min().reset_index()


def fwd(x):
    later = x.shift(-4)
    out = []
    for a, b in zip(x, later):
        if pd.isna(b) or b == 0 or pd.isna(a):
            out.append(np.nan)
        elif a == 0:
            out.append(math.copysign(math.inf, b))
        else:
            out.append(b / a - 1)
    return pd.Series(out, index=x.index)


def panel(data_dir):
    f = load(data_dir, "fundamentals")
    keys = f.assign(source_key=source_key(f["date_ticker"]))[["source_key", "date"]].drop_duplicates()
    keys["quarter"] = quarter(keys["date"]).values
    keys = keys.merge(ticker_map(load(data_dir, "symbols")), on="source_key", how="left")
    daily = daily_closes(load(data_dir, "quotes"))
    qe = quarter_ends(daily, load(data_dir, "index_bars"))
    p = keys.merge(qe[["ticker", "quarter", "close", "sp500_adj"]], on=["ticker", "quarter"], how="left")
    cal = pd.DataFrame({"date": sorted(daily["date"].unique())})
    cal["quarter"] = quarter(cal["date"]).values
    qend = cal.groupby("quarter")["date"].max().rename("qend").reset_index()
    idx = load(data_dir, "index_bars").groupby("bar_date")["adj_close"].max()
    p = p.merge(qend, on="quarter", how="left")
    p["sp500"] = [idx.get(q, np.nan) if isinstance(t, str) and not pd.isna(q) else np.nan
                  for q, t in zip(p["qend"], p["ticker"])]
    p = p.drop(columns=["sp500_adj", "qend"])
    p["year"] = pd.to_datetime(p["date"]).dt.year
    p = p.sort_values(["ticker", "date", "source_key"]).reset_index(drop=True)
    p["close_yoypc"] = np.nan
    p["sp500_yoypc"] = np.nan
    has = p["ticker"].notna()
    for _, g in p[has].groupby("ticker"):
        p.loc[g.index, "close_yoypc"] = fwd(g["close"].ffill()).values
        p.loc[g.index, "sp500_yoypc"] = fwd(g["sp500"].ffill()).values
    ex = p["close_yoypc"] - p["sp500_yoypc"]
    p["outperforms"] = (ex > 0.1).fillna(False) & ex.notna()
    return p[["source_key", "ticker", "date", "year", "quarter", "close", "sp500", "close_yoypc", "sp500_yoypc",
              "outperforms"]]


def assert_same(spark_pdf, brute_pdf, key, cols=None, rtol=1e-9):
    cols = cols or [c for c in brute_pdf.columns if c not in key]
    a = spark_pdf.sort_values(key).reset_index(drop=True)
    b = brute_pdf.sort_values(key).reset_index(drop=True)
    assert len(a) == len(b), (len(a), len(b))
    for k in key:
        assert [str(x) for x in a[k]] == [str(x) for x in b[k]], k
    for c in cols:
        x, y = a[c], b[c]
        if x.dtype.kind in "fc" or y.dtype.kind in "fc":
            xv, yv = x.astype(float).to_numpy(), y.astype(float).to_numpy()
            same = (np.isnan(xv) & np.isnan(yv)) | (xv == yv) | np.isclose(xv, yv, rtol=rtol, atol=1e-12)
            assert same.all(), (c, a[~same][key + [c]].head(), b[~same][key + [c]].head())
        else:
            assert [None if pd.isna(v) else v for v in x] == [None if pd.isna(v) else v for v in y], c
