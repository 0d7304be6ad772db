"""Walk-forward picks, daily values, drift and revisions against plain Python versions."""

import datetime as dt
import os
from collections import defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarterline.operators import backtesting as BT
from quarterline.operators.quantiles import exact_quantiles
from quarterline.plans import backtesting as BP
from quarterline.plans import evaluation as EV
from quarterline.plans import panel as PP
from quarterline.plans import prices as PR
from quarterline.plans.panel import PanelInputs
from quarterline.sources.tables import Tables

TABLES = ["fundamentals", "symbols", "quotes", "index_bars"]


def test_prices_after_a_quarter_never_change_its_forest(spark, sf001, tmp_path):
    """The copy has tenfold, and partly missing, prices after 2012Q2."""
    tables, changed = Tables(spark, sf001), str(tmp_path / "changed")
    for name in TABLES:
        df = getattr(tables, name)
        if name == "quotes":
            late = F.col("quoted_at") >= "2012-07-01"
            df = df.where(~late | (F.col("quote_id") % 3 > 0)).withColumn("adj_close", F.when(late, F.col("adj_close") * 10).otherwise(F.col("adj_close")))
        df.write.parquet(f"{changed}/{name}.parquet")
    chances = []
    for i, folder in enumerate([sf001, changed]):
        out = str(tmp_path / f"out-{i}")
        table = BP.walk_forward_backtest(spark, folder, out, trees=10, quarters=["2011Q2", "2012Q2"]).collect()
        assert {r["quarter"] for r in table} == {"2011Q2", "2012Q2"}
        picks = spark.read.parquet(f"{out}/picks").collect()
        chances.append({(r["source_key"], r["date"]): r["probability_true"] for r in picks})
    shared = chances[0].keys() & chances[1].keys()  # rows without a later price drop out
    assert shared and all(chances[0][k] == chances[1][k] for k in shared)


def test_only_known_returns_train(spark):
    rows = [("A", f"20{10 + i // 4}Q{i % 4 + 1}", dt.date(2010 + i // 4, 3 * (i % 4) + 3, 28)) for i in range(7)]
    panel = spark.createDataFrame([(t, t, q, d) for t, q, d in rows], "source_key string, ticker string, quarter string, date date")
    known = BT.with_known_quarter(panel).withColumn("label", F.col("quarter") == "2010Q2")
    assert {r["quarter"]: r["known_quarter"] for r in known.collect()} == {
        "2010Q1": "2011Q1", "2010Q2": "2011Q2", "2010Q3": "2011Q3", "2010Q4": None, "2011Q1": None, "2011Q2": None, "2011Q3": None}
    sizes = {r["quarter"]: (r["n_test"], r["n_true"], r["n_false"]) for r in BT.training_sizes(known).collect()}
    assert sizes["2010Q4"] == (1, 0, 0) and sizes["2011Q1"] == (1, 0, 1) and sizes["2011Q3"] == (1, 1, 2)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_values_equal_a_loop_over_days(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    inputs = PanelInputs(spark, path)
    picks, quarters = EV.rule_picks(inputs)
    chosen = defaultdict(set)
    for r in picks.collect():
        chosen[r["quarter"]].add(r["ticker"])
    closes, days = {}, set()
    for r in PR.forward_fill_prices(spark, path).collect():
        closes[r["ticker"], r["date"]] = r["close"]
        days.add(r["date"])
    bars = defaultdict(list)
    for r in inputs.t.index_bars.where("adj_close is not null").collect():
        bars[r["bar_date"]].append(r["adj_close"])
    days, bar_days = sorted(days), sorted(bars)
    index = {d: max(bars[max(b for b in bar_days if b <= d)]) if bar_days[0] <= d else None for d in days}
    label = lambda d: f"{d.year}Q{(d.month + 2) // 3}"
    expected = {}
    for quarter in {r["quarter"] for r in quarters.collect()}:
        inside = [d for d in days if label(d) == quarter]
        if not inside:
            continue
        first, until = inside[-1], f"{int(quarter[:4]) + 1}{quarter[4:]}"
        held = [t for t in chosen[quarter] if (closes.get((t, first)) or 0) > 0]
        for day in (d for d in days if d >= first and label(d) <= until):
            against = index[day] / index[first] if index[first] else None
            value = np.mean([closes[t, day] / closes[t, first] for t in held]) if held else against
            expected[quarter, day] = (len(held), value, against)
    got = {(r["quarter"], r["trade_date"]): tuple(r)[2:] for r in BP.daily_pick_value(spark, path).collect()}
    assert got.keys() == expected.keys()
    for key, row in expected.items():
        assert got[key] == pytest.approx(row, rel=1e-9)


def test_feature_drift_equals_pandas(spark, sf001):
    ks = PanelInputs(spark, sf001).keystats("ticker").drop("source_key", "ticker", "date", "year", "close", "close_yoypc", "sp500", "sp500_yoypc")
    frame = ks.toPandas().replace([np.inf, -np.inf], 0.0).groupby("quarter")
    got = PP.feature_drift(spark, sf001).toPandas().set_index(["feature", "quarter"]).sort_index()
    assert len(got) == 47 * len(frame)
    for name, share in [("q25", 0.25), ("q50", 0.5), ("q75", 0.75)]:
        expected = frame.quantile(share).unstack()
        assert np.allclose(got[name].astype(float), expected.reindex(got.index).astype(float), equal_nan=True)
    assert np.allclose(got["mean"].astype(float), frame.mean().unstack().reindex(got.index).astype(float), equal_nan=True)
    assert got.loc[("market_cap", "2023Q3"), "is_train"] and not got.loc[("market_cap", "2023Q4"), "is_train"]


def test_quantiles_of_skewed_groups(spark):
    draw = np.random.default_rng(4)
    values = pd.DataFrame({"g": ["few"] * 3 + ["ties"] * 900 + ["many"] * 4000,
                           "v": [1.5, -2.0, 9.0, *draw.integers(0, 3, 900), *draw.lognormal(0, 4, 4000)]})
    shares = {"low": 0.0, "third": 1 / 3, "median": 0.5, "high": 0.99}
    rows = spark.createDataFrame(values).unionByName(spark.createDataFrame([("none", None)], "g string, v double"))
    got = {r["g"]: tuple(r)[1:] for r in exact_quantiles(rows, ["g"], "v", shares, ranges=8).collect()}
    assert got.keys() == {"few", "ties", "many"}
    for name, group in values.groupby("g")["v"]:
        assert got[name] == pytest.approx(tuple(group.quantile(list(shares.values()))))


def scored_rows(spark, quarters):
    """Made-up returns, the first ``k`` of each quarter being picked."""
    rows = [(f"K{i}", dt.date(2020, 1, 1), q, f"T{i}", i < k, float(r)) for q, (k, returns) in quarters.items() for i, r in enumerate(returns)]
    return spark.createDataFrame(rows, "source_key string, date date, quarter string, ticker string, prediction boolean, close_yoypc double")


def test_luck_equals_a_count_of_all_choices(spark):
    draw = np.random.default_rng(8)
    quarters = {"2020Q1": (3, draw.normal(size=12)), "2020Q2": (2, [0.1, 0.1, 0.1, 0.2]), "2020Q3": (4, draw.normal(size=4)), "2020Q4": (0, [0.3, 0.4]),
                "2021Q1": (1, [9.0, *draw.normal(size=9)])}
    got = {r["quarter"]: r for r in BT.pick_luck(scored_rows(spark, quarters)).collect()}
    assert got.keys() == {*quarters, "all"}
    for quarter, (k, returns) in quarters.items():
        row = got[quarter]
        assert (row["n_rows"], row["n_picks"], row["tickers"]) == (len(returns), k, [f"T{i}" for i in range(k)])
        if k:
            means = [np.mean(c) for c in combinations(returns, k)]
            assert row["p_luck"] == pytest.approx(np.mean(np.array(means) >= np.mean(returns[:k]) - 1e-9), abs=0.02)
            assert (row["pick_return"], row["luck_return"]) == pytest.approx((np.mean(returns[:k]), np.mean(returns)))
        else:
            assert row["pick_return"] is row["luck_return"] is row["p_luck"] is None
    held = [np.mean(r[:k]) for k, r in quarters.values() if k]
    assert got["2020Q3"]["p_luck"] == 1 and got["all"]["tickers"] is None and got["all"]["pick_return"] == pytest.approx(np.mean(held))
    sums = np.zeros(1)
    for k, returns in quarters.values():
        if k:
            sums = np.add.outer(sums, [np.mean(c) for c in combinations(returns, k)]).ravel()
    assert got["all"]["p_luck"] == pytest.approx(np.mean(sums >= sum(held) - 1e-9), abs=0.02)
    nobody = BT.pick_luck(scored_rows(spark, {})).collect()
    assert [tuple(r) for r in nobody] == [("all", 0, 0, None, None, None, None)]


def test_draws_over_several_tasks_are_fair(spark):
    returns = np.arange(40.0) ** 2
    means = BT.random_picks(scored_rows(spark, {"2020Q1": (15, returns)}), 20_000, 1, block=6).toPandas()["mean"]
    assert len(means) == 20_000 and means.mean() == pytest.approx(returns.mean(), rel=0.01)
    assert means.var() == pytest.approx(returns.var(ddof=1) / 15 * (1 - 15 / 40), rel=0.05)
