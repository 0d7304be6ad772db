import math

import pytest
from pyspark.sql import functions as F

from quarterline.operators import features as FE
from quarterline.operators import fundamentals as FU
from quarterline.operators import panel as PN


def _series(spark, values, col="x"):
    rows = [("K", f"2020-{i + 1:02d}-01", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"source_key string, d string, {col} double").withColumn(
        "date", F.to_date("d")).drop("d")


def test_pct_change_worked_case(spark):
    df = _series(spark, [10.0, None, 15.0, 0.0, 0.0, 5.0])
    out = FU.pct_change(df, ["x"], periods=(1,)).orderBy("date").collect()
    assert [r["x_qoqpc"] for r in out] == [None, 0.0, 0.5, -1.0, None, math.inf]


def test_trailing_sum_needs_four_finite_rows(spark):
    df = _series(spark, [1.0, 2.0, 3.0, 4.0, None, 1.0, 1.0, 1.0, 1.0, float("inf")])
    out = FU.trailing_sum(df, {"x": "x4"}).orderBy("date").collect()
    assert [r["x4"] for r in out] == [None, None, None, 10.0, None, None, None, None, 4.0, None]


def test_impute_partly_missing_forward_fills_then_zero(spark):
    rows = [("K", "2020-01-01", None, 5.0, 10.0), ("K", "2020-02-01", 2.0, 5.0, 10.0), ("K", "2020-03-01", None, 5.0, 10.0)]
    df = spark.createDataFrame(rows, "source_key string, d string, t double, n double, m double").withColumn(
        "date", F.to_date("d"))
    out = FU.impute_by_entity(df, [("t", "n", "m")]).orderBy("date").collect()
    assert [r["t"] for r in out] == [0.0, 2.0, 2.0]


def test_impute_wholly_missing_uses_ratio(spark):
    rows = [("K", "2020-01-01", None, 6.0, 3.0), ("K", "2020-02-01", None, 8.0, 0.0), ("K", "2020-03-01", None, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "source_key string, d string, t double, n double, m double").withColumn(
        "date", F.to_date("d"))
    out = FU.impute_by_entity(df, [("t", "n", "m")]).orderBy("date").collect()
    assert [r["t"] for r in out] == [2.0, math.inf, None]


def test_impute_rules_chain_on_earlier_results(spark):
    rows = [("K", "2020-01-01", None, 50.0, 10.0)]
    df = spark.createDataFrame(rows, "source_key string, d string, longtermdebt double, totalliabilities double, "
                                     "shareholderequity double").withColumn("date", F.to_date("d"))
    df = df.withColumn("debtequityratio", F.lit(None).cast("double"))
    rules = [("longtermdebt", "totalliabilities", None), ("debtequityratio", "longtermdebt", "shareholderequity")]
    r = FU.impute_by_entity(df, rules).first()
    assert (r["longtermdebt"], r["debtequityratio"]) == (50.0, 5.0)


def test_graham_number_worked_case(spark):
    rows = [(1, 2.0, 5.0, 10.0), (2, -1.0, 5.0, 10.0), (3, 2.0, 5.0, 0.0), (4, None, 5.0, 10.0)]
    df = spark.createDataFrame(rows, "i int, eps4 double, bookvaluepershare double, close double")
    out = FE.graham_number(df).orderBy("i").collect()
    assert out[0]["graham"] == 15.0 and out[0]["graham_to_price"] == 1.5
    assert out[1]["graham"] == 0.0 and out[1]["graham_to_price"] == 0.0
    assert out[2]["graham_to_price"] == math.inf
    assert out[3]["graham"] == 0.0


def test_training_label_is_inclusive_and_rejects_negative_threshold(spark):
    rows = [("K", "2020-01-01", "T", 0.5, 0.25), ("K", "2020-04-01", "T", None, 0.1), ("K", "2020-07-01", "T", 0.3, 0.25)]
    df = spark.createDataFrame(rows, "source_key string, d string, ticker string, close_yoypc double, sp500_yoypc double")
    out = PN.training_labels(df.withColumn("date", F.to_date("d")), 0.25).orderBy("date").collect()
    assert [r["label"] for r in out] == [True, False, False]
    assert out[1]["excess_pts"] is None
    with pytest.raises(ValueError):
        PN.training_labels(df, -0.1)


def test_outperformance_flag_is_strict(spark):
    rows = [("K", "T", "2020-01-01", 1.0, 1.0)]
    df = spark.createDataFrame(rows, "source_key string, ticker string, d string, close double, sp500 double")
    df = df.withColumn("date", F.to_date("d"))
    out = PN.attach_forward_returns(df).first()
    assert out["outperforms"] is False


def test_chronological_split_28_quarters(spark):
    rows = [("K", f"{2000 + q // 4}-{(q % 4) * 3 + 1:02d}-15") for q in range(28)]
    df = spark.createDataFrame(rows, "source_key string, d string").withColumn("date", F.to_date("d"))
    out = PN.chronological_split(df, 0.2).groupBy("is_train").count().collect()
    counts = {r["is_train"]: r["count"] for r in out}
    assert counts == {True: 22, False: 6}


def test_random_split_ignores_partitioning(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("source_key"), F.lit("2020-01-01").alias("date"))
    a = PN.random_split(df, 0.2).where("is_test").select("source_key").collect()
    b = PN.random_split(df.repartition(7), 0.2).where("is_test").select("source_key").collect()
    assert sorted(r[0] for r in a) == sorted(r[0] for r in b)
    share = len(a) / 2000
    assert abs(share - 0.2) <= 0.01 + 3 * math.sqrt(0.2 * 0.8 / 2000)


def test_ordered_tail_split_takes_the_last_rows(spark):
    rows = [(str(i % 3), f"2020-01-{i // 3 + 1:02d}") for i in range(10)]
    df = spark.createDataFrame(rows, "source_key string, date string")
    out = PN.ordered_tail_split(df, 0.25).where("is_test").orderBy("date", "source_key").collect()
    assert [(r["date"], r["source_key"]) for r in out] == [("2020-01-03", "1"), ("2020-01-03", "2"), ("2020-01-04", "0")]


def test_clean_model_rows_drops_missing_and_zeroes_infinity(spark):
    rows = [(1, 1.0, float("inf"), 20000.0), (2, None, 1.0, 1.0), (3, 2.0, float("-inf"), -5.0)]
    df = spark.createDataFrame(rows, "i int, a double, b double, trailing_pe double")
    out = FE.clean_model_rows(df, ["a", "b", "trailing_pe"]).orderBy("i").collect()
    assert [(r["i"], r["b"], r["trailing_pe"]) for r in out] == [(1, 0.0, 0.0), (3, 0.0, -5.0)]
