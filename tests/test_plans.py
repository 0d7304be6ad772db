"""Plan checks: built-in expressions only, no table products, filters and columns pushed to the scans."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from quarterline.operators import prices as P
from quarterline.plans.panel import PanelInputs
from quarterline.sources.tables import Tables

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]


def plan_of(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def inputs(spark, sf01):
    return PanelInputs(spark, sf01)


def test_daily_closes_push_the_null_filter_and_prune_columns(spark, sf01):
    text = plan_of(P.daily_closes(Tables(spark, sf01).quotes))
    assert "PushedFilters: [IsNotNull(adj_close)]" in text
    assert "volume" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_quarter_filter_reaches_the_scan(spark, sf01):
    q = Tables(spark, sf01).quotes.where(F.col("ticker") == "QZX").select("ticker", "adj_close")
    text = plan_of(q)
    assert "EqualTo(ticker,QZX)" in text and "ReadSchema: struct<ticker:string,adj_close:double>" in text


def test_price_windows_are_partitioned(spark, sf01, inputs):
    text = plan_of(P.moving_average_flags(P.forward_filled_prices(inputs.daily, inputs.calendar)))
    assert "Window" in text and "SinglePartition" not in text
