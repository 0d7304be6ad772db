import os

import numpy as np
import pandas as pd
import pytest

import brute
from quarterline.operators import panel as PN
from quarterline.plans import incremental as INC
from quarterline.plans import panel as PL
from quarterline.plans import storage as STO


def split_files(src_dir, name, dest, parts, sort_col=None, reverse=False):
    df = brute.load(src_dir, name)
    if sort_col:
        df = df.sort_values(sort_col, kind="stable")
    chunks = np.array_split(np.arange(len(df)), parts)
    if reverse:
        chunks = chunks[::-1]
    paths = []
    for i, idx in enumerate(chunks):
        p = os.path.join(dest, f"{name}-{i:03d}.parquet")
        df.iloc[idx].to_parquet(p, index=False)
        paths.append(p)
    return paths


def stage(paths, folder, upto):
    os.makedirs(folder, exist_ok=True)
    for p in paths[:upto]:
        target = os.path.join(folder, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


def brute_daily(quotes):
    q = quotes[quotes["adj_close"].notna() & (quotes["adj_close"] > 0)].copy()
    q["trade_date"] = brute.utc_day(q["quoted_at"])
    n = q.groupby(["ticker", "trade_date"])["quote_id"].nunique().rename("n_prints")
    best = q.sort_values(["ticker", "trade_date", "quoted_at", "loaded_at", "quote_id"]).groupby(
        ["ticker", "trade_date"]).tail(1)
    out = best.set_index(["ticker", "trade_date"])[["close", "adj_close", "quote_id"]].join(n).reset_index()
    return out


def test_load_fundamentals_is_idempotent(spark, sf001, tmp_path):
    out = str(tmp_path / "store")
    first = STO.load_fundamentals_table(spark, sf001, out).count()
    second = STO.load_fundamentals_table(spark, sf001, out).count()
    assert first == second == len(brute.load(sf001, "fundamentals"))


def test_different_loads_stay_side_by_side(spark, sf001, tmp_path):
    from quarterline.sources.tables import Tables

    rows = Tables(spark, sf001).fundamentals.limit(50).persist()
    table = str(tmp_path / "statements")
    for batch in (rows, rows.limit(20), rows):
        STO.load_fundamentals_batch(batch, table)
    assert STO.read_fundamentals_table(spark, table).count() == 70


def test_history_sink_replaces_only_present_companies(spark, sf01, tmp_path):
    from pyspark.sql import functions as F

    from quarterline.operators.fundamentals import dedup_fundamentals
    from quarterline.sources.tables import Tables

    path = str(tmp_path / "hist")
    dedup = dedup_fundamentals(Tables(spark, sf01).fundamentals)
    STO.write_statement_history(dedup, path)
    before = STO.read_statement_history(spark, path).toPandas()
    one = before["source_key"].iloc[0]
    changed = dedup.where(F.col("source_key") == one).withColumn("revenue", F.lit(-1.0))
    STO.write_statement_history(changed, path)
    after = STO.read_statement_history(spark, path).toPandas()
    assert len(after) == len(before)
    assert (after[after["source_key"] == one]["revenue"] == -1.0).all()
    keep = ["source_key", "date", "netincome"]
    brute.assert_same(after[after["source_key"] != one][keep], before[before["source_key"] != one][keep],
                      ["source_key", "date"])


@pytest.mark.parametrize("n_batches", [2])
def test_incremental_panel_equals_full_build_after_each_batch(spark, sf001, tmp_path, n_batches):
    from quarterline.sources.tables import Tables

    t = Tables(spark, sf001)
    ref = INC.PanelRefresher(spark, str(tmp_path / "state"), t.symbols, t.index_bars)
    seen_q, seen_f = None, None
    for batch_id, q, f in INC.batches_of(spark, sf001, n_batches):
        assert ref.apply(batch_id, q, f)
        seen_q = q if seen_q is None else seen_q.unionByName(q)
        seen_f = f if seen_f is None else seen_f.unionByName(f)
        want = PN.quarterly_panel(seen_f, t.symbols, seen_q, t.index_bars).toPandas()
        brute.assert_same(ref.panel().toPandas(), want, ["source_key", "date"])
    assert not ref.apply(batch_id, q, f)
    full = PL.PanelInputs(spark, sf001).panel.toPandas()
    brute.assert_same(ref.panel().toPandas(), full, ["source_key", "date"])
