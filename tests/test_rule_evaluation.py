import math

import numpy as np
import pandas as pd
import pytest

import brute
from quarterline.plans import evaluation as EV


@pytest.fixture(params=["sf01", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _ratio(a, b):
    if pd.isna(a) or pd.isna(b):
        return np.nan
    if b == 0:
        return np.nan if a == 0 else math.copysign(math.inf, a)
    return a / b


def rule_rows(data_dir):
    p = brute.panel(data_dir)
    p = p[p["ticker"].notna()].copy()
    ex = 100 * p["close_yoypc"] - 100 * p["sp500_yoypc"]
    p = p[ex.notna() & ~np.isnan(ex.astype(float))].copy()
    p["label"] = (100 * p["close_yoypc"] - 100 * p["sp500_yoypc"]) >= 10.0
    d = brute.dedup(brute.load(data_dir, "fundamentals")).sort_values(["source_key", "date"])
    d["rf"] = d.groupby("source_key")["revenue"].ffill()
    d["prev"] = d.groupby("source_key")["rf"].shift(4)
    d["revenue_yoy"] = [_ratio(a, b) - 1 for a, b in zip(d["rf"], d["prev"])]
    p = p.merge(d[["source_key", "date", "revenue_yoy"]], on=["source_key", "date"], how="left")
    p["prediction"] = (p["revenue_yoy"] > 0).fillna(False)
    return p


def periods(rows):
    out = []
    for q, g in rows.groupby("quarter"):
        picked = g[g["prediction"]]
        idx = g["sp500_yoypc"].mean()
        out.append({"quarter": q, "tickers": ",".join(sorted(set(picked["ticker"]))), "n_picks": len(picked),
                    "pick_return": picked["close_yoypc"].mean() if len(picked) else idx, "index_return": idx})
    out = pd.DataFrame(out).sort_values("quarter").reset_index(drop=True)
    out["position"] = range(len(out))
    return out


def ledger(r, initial=10000.0, increment=3000.0, fee=0.0025, tax=0.19):
    c = 1 - fee
    n = len(r)
    inflow = [initial if i == 0 else increment for i in range(n)]
    net = [x * c for x in inflow]
    sold, value = [0.0] * n, [0.0] * n
    for i in range(n):
        if i >= 4:
            prev = r[i - 4]
            g = (1 + prev * ((1 - tax) if prev > 0 else 1)) * c
            sold[i] = (sold[i - 4] + net[i - 4]) * g
        deduct = 0.0 if i < 4 else sum(net[j] for j in range(i % 4, i, 4))
        value[i] = (value[i - 1] if i else 0.0) + net[i] - deduct + sold[i] * c
    return inflow, sold, value


def test_period_picks_match_bruteforce(spark, data_dir):
    want = periods(rule_rows(data_dir))
    got = EV.period_picks(spark, data_dir).toPandas()
    got["tickers"] = got["tickers"].map(lambda a: ",".join(a))
    brute.assert_same(got, want[got.columns], ["quarter"])


def test_portfolio_ledger_matches_loop(spark, data_dir):
    per = periods(rule_rows(data_dir))
    rows = []
    for strategy, col in [("model", "pick_return"), ("index", "index_return")]:
        inflow, sold, value = ledger(list(per[col]))
        for i in range(len(per)):
            rows.append({"strategy": strategy, "position": i, "quarter": per["quarter"][i],
                         "inflow": inflow[i], "sold": sold[i], "value": value[i]})
    want = pd.DataFrame(rows)
    got = EV.portfolio_ledger(spark, data_dir).toPandas()
    brute.assert_same(got, want, ["strategy", "position"], rtol=1e-9)


def test_confusion_and_summary_match_bruteforce(spark, data_dir):
    rows = rule_rows(data_dir)
    cm = {(r["label"], r["prediction"]): r["n"] for r in EV.confusion_matrix(spark, data_dir).collect()}
    for y in (False, True):
        for p in (False, True):
            assert cm[(y, p)] == int(((rows["label"] == y) & (rows["prediction"] == p)).sum())
    summ = {r["prediction"]: r for r in EV.pick_summary(spark, data_dir).collect()}
    for p, g in rows.groupby("prediction"):
        fin = g["close_yoypc"].replace([np.inf, -np.inf], np.nan)
        assert summ[p]["n"] == len(g) and np.isclose(summ[p]["mean_close_yoypc"], fin.mean())
