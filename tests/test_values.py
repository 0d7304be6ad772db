"""Values of whole jobs against plain pandas and Python versions."""

import os

import brute
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarterline.operators import backtesting as BT
from quarterline.operators import features as FE
from quarterline.operators.fundamentals import IMPUTE_RULES
from quarterline.plans import evaluation as EV
from quarterline.plans import modeling as MP
from quarterline.plans import panel as PP


def ratio(a, b):
    """a / b where x/0 is infinite and 0/0 missing."""
    with np.errstate(divide="ignore", invalid="ignore"):
        out = np.asarray(a, float) / np.asarray(b, float)
    return pd.Series(np.where(np.isnan(out), np.nan, np.where(np.asarray(b, float) == 0, np.sign(np.asarray(a, float)) * np.inf, out)), index=getattr(a, "index", None))


def plain_keystats(folder):
    rows = brute.dedup(brute.load(folder, "fundamentals")).sort_values(["source_key", "date"]).reset_index(drop=True)
    done = []
    for _, g in rows.groupby("source_key"):
        g = g.copy()
        for target, num, den in IMPUTE_RULES:
            if g[target].notna().any():
                g[target] = g[target].ffill().fillna(0.0)
            else:
                g[target] = g[num] if den is None else ratio(g[num], g[den])
        for m in {*FE.LEVEL_QOQ_YOY, *FE.LEVEL_YOY, *FE.QOQ_YOY}:
            filled = g[m].ffill()
            g[f"{m}_qoqpc"], g[f"{m}_yoypc"] = ratio(filled, filled.shift(1)) - 1, ratio(filled, filled.shift(4)) - 1
        for m, name in [("epsearningspershare", "eps4"), ("revenue", "revenue4"), ("ebitda", "ebitda4")]:
            g[name] = g[m].where(np.isfinite(g[m])).rolling(4).sum()
        done.append(g)
    rows = brute.panel(folder).dropna(subset=["ticker"]).merge(pd.concat(done), on=["source_key", "date"])
    cap = rows.sharesoutstanding * rows.close * 1e6
    value = cap + rows.totalliabilities - rows.cashonhand
    rows["market_cap"], rows["trailing_pe"], rows["price_book"] = cap, ratio(rows.close, rows.eps4), ratio(rows.close, rows.bookvaluepershare)
    rows["price_sales"], rows["ev_revenue"], rows["ev_ebitda"] = ratio(cap, rows.revenue4) / 1e6, ratio(value, rows.revenue4) / 1e6, ratio(value, rows.ebitda4) / 1e6
    rows["revenue_per_share"] = ratio(rows.revenue, rows.sharesoutstanding)
    positive = (rows.eps4 > 0) & (rows.bookvaluepershare > 0)
    rows["graham_to_price"] = np.where(positive, ratio(np.sqrt((22.5 * rows.eps4 * rows.bookvaluepershare).where(positive)), rows.close), 0.0)
    return rows.sort_values("date").groupby(["source_key", "quarter"], as_index=False).nth(0)


def test_keystats_equal_a_pandas_build(spark, sf01, tmp_path):
    got = PP.build_keystats(spark, sf01, str(tmp_path)).toPandas()
    want = plain_keystats(sf01)
    brute.assert_same(got, want, ["source_key", "date"], [f for f in FE.FEATURES if f not in FE.TREND_FLAGS], rtol=1e-7)
    assert (got["in_sample"] == (pd.to_datetime(got["date"]) <= "2023-09-30")).all()


def test_rule_reports(spark, sf01):
    scored = EV._scored(spark, sf01).toPandas()
    profile = {(r["prediction"], r["measure"]): (r["mean"], r["n"]) for r in EV.class_profile(spark, sf01).collect()}
    for said, group in scored.assign(label=scored["label"].astype(float)).groupby("prediction"):
        for measure in ["close_yoypc", "sp500_yoypc", "label", "revenue_yoy"]:
            values = group[measure].astype(float).replace([np.inf, -np.inf], np.nan).dropna()
            assert profile[said, measure] == (pytest.approx(values.mean()), len(values))
    ends = brute.quarter_ends(brute.daily_closes(brute.load(sf01, "quotes")), brute.load(sf01, "index_bars"))
    close, index = ends.set_index(["ticker", "quarter"])["close"].to_dict(), ends.groupby("quarter")["sp500_close"].max().dropna().to_dict()
    picks, quarters = EV.rule_picks(PP.PanelInputs(spark, sf01))
    chosen = picks.distinct().toPandas().groupby("quarter")["ticker"].apply(list).to_dict()
    got = {r["quarter"]: r for r in EV.realized_return(spark, sf01).collect()}
    assert got.keys() == {r["quarter"] for r in quarters.collect()}
    for quarter, row in got.items():
        later = f"{int(quarter[:4]) + 1}{quarter[4:]}"
        pairs = [(close.get((t, quarter)), close.get((t, later))) for t in chosen.get(quarter, [])]
        gains = [b / a - 1 for a, b in pairs if a and b and a == a and b == b]
        assert row["n_picks"] == len(pairs) and (row["realized_return"] == pytest.approx(np.mean(gains)) if gains else row["realized_return"] is None)
        if index.get(quarter) and index.get(later):
            assert row["index_return"] == pytest.approx(index[later] / index[quarter] - 1)


def test_correlations_equal_pandas(spark, sf001):
    ks = PP.PanelInputs(spark, sf001).keystats("ticker")
    frame = FE.model_rows(ks, pe_bound=None).toPandas()
    frame["excess_return"] = frame["close_yoypc"] - frame["sp500_yoypc"]
    expected = frame[[*FE.FEATURES, "excess_return"]].astype(float).corr("spearman")
    rows = MP.feature_correlation(spark, sf001).collect()
    assert len(rows) == 1128 and {r["n_rows"] for r in rows} == {len(frame)}
    for r in rows:
        want = expected.loc[r["feature_a"], r["feature_b"]]
        assert r["feature_a"] < r["feature_b"] and (r["correlation"] is None if want != want else r["correlation"] == pytest.approx(want, abs=2e-6))


def test_sector_effects_add_up_to_the_lead_of_the_picks(spark):
    """Made-up returns of ten companies in three sectors over two quarters; nothing is picked in the second."""
    draw = np.random.default_rng(2)
    rows = [(f"K{i}", f"K{i}", q, float(draw.normal()), q == "2020Q1" and i % 3 == 0) for q in ("2020Q1", "2020Q2") for i in range(10)]
    scored = spark.createDataFrame(rows, "source_key string, ticker string, quarter string, close_yoypc double, prediction boolean")
    symbols = spark.createDataFrame([(f"k{i} ", f"K{i}", ["A", "B", "C"][i % 4 % 3]) for i in range(10)], "ticker string, source_key string, sector string")
    got = BT.sector_attribution(scored, symbols).toPandas()
    first = got[got["quarter"] == "2020Q1"]
    picked, every = [r[3] for r in rows if r[4]], [r[3] for r in rows if r[2] == "2020Q1"]
    assert first["allocation"].sum() + first["selection"].sum() == pytest.approx(np.mean(picked) - np.mean(every))
    assert got[got["quarter"] == "2020Q2"][["allocation", "selection"]].isna().all(axis=None) and got["n_rows"].sum() == 20
