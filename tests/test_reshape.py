from pyspark.sql import functions as F

from quarterline.operators import features as FE
from quarterline.operators import modeling as ML
from quarterline.operators import panel as PN
from quarterline.operators import prices as P


def test_unpivot_is_the_inverse_of_the_matrix(spark):
    rows = [("A", "2020-01-01", 1.0), ("A", "2020-01-02", None), ("B", "2020-01-02", 3.0), ("C", "2020-01-01", None)]
    long = spark.createDataFrame(rows, "ticker string, d string, close double").withColumn("date", F.to_date("d")).drop("d")
    wide = P.price_matrix(long)
    assert wide.columns == ["date", "A", "B"]
    back = P.unpivot_prices(wide).orderBy("date", "ticker").collect()
    assert [(str(r["date"]), r["ticker"], r["close"]) for r in back] == [
        ("2020-01-01", "A", 1.0), ("2020-01-01", "B", None), ("2020-01-02", "A", None), ("2020-01-02", "B", 3.0)]


def test_drop_empty_entities(spark):
    df = spark.createDataFrame([("A", 1.0), ("B", None), ("B", None)], "ticker string, close double")
    assert [r["ticker"] for r in P.drop_empty_entities(df).collect()] == ["A"]


def test_select_features_and_outliers(spark):
    cols = FE.KEY_COLUMNS + FE.FEATURES
    df = spark.createDataFrame([tuple([None] * len(cols))], ", ".join(f"{c} string" for c in cols))
    assert FE.select_features(df, exclude=["market_cap"]).columns == FE.KEY_COLUMNS + FE.FEATURES[1:]
    assert FE.select_features(df, include=["price_book"]).columns == FE.KEY_COLUMNS + ["price_book"]
    pe = spark.createDataFrame([(10001.0,), (-10000.0,), (5.0,)], "trailing_pe double")
    assert [r[0] for r in FE.zero_outliers(pe).collect()] == [0.0, -10000.0, 5.0]


def test_filter_periods_and_union(spark):
    a = spark.createDataFrame([("K", "2020Q1", 1.0)], "source_key string, quarter string, x double")
    b = spark.createDataFrame([("L", "2020Q2")], "source_key string, quarter string")
    both = PN.union_entities([a, b, a])
    assert both.count() == 3 and both.where("x is null").count() == 1
    assert PN.filter_periods(both, ["2020Q2"]).count() == 1
    assert PN.filter_periods(both, b.select("quarter")).count() == 1


def test_top_features():
    assert ML.top_features([("a", 0.2), ("b", 0.5), ("c", 0.2)], 2) == ["b", "a"]
