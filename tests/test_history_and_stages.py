"""The panel's history against builds from what had arrived, staged runs, empty inputs and the command line."""

import datetime as dt
import os
import sys

import pytest
from pyspark.sql import functions as F

from quarterline import submit
from quarterline.functions import utc_date
from quarterline.operators import panel as PN
from quarterline.plans import history, picks
from quarterline.plans.incremental import PanelRefresher
from quarterline.sources.tables import Tables


@pytest.mark.parametrize("folder,days", [("sf0.001", ["2003-03-30", "2009-12-31", "2010-01-04"]), ("odd", ["2012-07-20", "2020-09-30"])])
def test_versions_equal_panels_of_what_had_arrived(spark, data_root, tmp_path, folder, days):
    """Prints are made to arrive up to 100 days late, so that many rows change after their quarter."""
    source, late = Tables(spark, os.path.join(data_root, folder)), str(tmp_path / "late")
    delay = F.when(F.pmod(F.xxhash64("quote_id"), F.lit(3)) == 0, F.pmod(F.xxhash64("quote_id"), F.lit(100))).otherwise(0)
    for name in ["fundamentals", "symbols", "index_bars"]:
        getattr(source, name).write.parquet(f"{late}/{name}.parquet")
    source.quotes.withColumn("loaded_at", F.greatest("loaded_at", "quoted_at") + F.make_dt_interval(delay.cast("int"))).write.parquet(f"{late}/quotes.parquet")
    t = Tables(spark, late)
    versions = history.point_in_time_panel(spark, late, str(tmp_path / "out")).cache()
    for day in [*days, "2100-01-01"]:
        until = F.to_date(F.lit(day))
        arrived = t.fundamentals.where(F.last_day(F.make_date(F.year("date"), F.quarter("date") * 3, F.lit(1))) <= until)
        expected = PN.quarterly_panel(arrived, t.symbols, t.quotes.where(utc_date("loaded_at") <= until), t.index_bars.where(F.col("bar_date") <= until))
        got = history.panel_on_day(spark, str(tmp_path / "out"), day)
        assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
    spans = {}
    for r in versions.orderBy("known_from").collect():
        spans.setdefault((r["source_key"], r["date"]), []).append((r["known_from"], r["known_to"]))
    assert any(len(s) > 2 for s in spans.values())
    for s in spans.values():
        assert s[-1][1] is None and all(a[1] + dt.timedelta(1) == b[0] for a, b in zip(s, s[1:]))


def test_a_run_from_any_stored_stage_returns_the_same_rows(spark, sf01, tmp_path):
    out = str(tmp_path / "run")
    settings = {"trees": 10, "max_depth": 3}
    whole = sorted(map(tuple, picks.picks_from_pages(spark, sf01, out, **settings).collect()))
    assert whole and all(0 <= r[5] <= 1 and r[6] == (r[5] > 0.5) for r in whole)
    for i, stage in enumerate(["panel", "keystats", "model", "picks"]):  # these no longer need pages or prices
        os.rename(f"{out}/{list(picks.STAGES)[i]}", f"{out}/hidden-{i}")
        again = picks.picks_from_pages(spark, "/nowhere", out, start_after=stage, **settings)
        assert sorted(map(tuple, again.collect())) == whole
    with pytest.raises(ValueError, match="not complete"):
        picks.picks_from_pages(spark, sf01, str(tmp_path / "new"), start_after="panel")


def test_command_line_reads_typed_settings():
    job, folder, settings, save = submit.parse(["walk_forward_backtest", "/data", "--quarters", "2020Q1,2020Q2", "--threshold", "0.2", "--trees", "50"])
    assert job is sys.modules["quarterline.plans.backtesting"].walk_forward_backtest and (folder, save) == ("/data", None)
    assert settings == {"quarters": ["2020Q1", "2020Q2"], "threshold": 0.2, "trees": 50}
    assert {"build_quarterly_panel", "grid_search", "picks_from_pages", "point_in_time_panel", "predict_picks"} <= submit.jobs().keys()
    with pytest.raises(SystemExit):
        submit.parse(["grid_search", "/data", "--folds", "many"])
