import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarterline.operators import features as FE
from quarterline.operators import modeling as ML
from quarterline.plans import modeling as MP

FEATS = [f"f{i}" for i in range(6)]


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up rows: the label is decided by f0 (with a little noise); the other features are noise."""
    n = 1200
    df = spark.range(n).select(
        F.col("id").cast("string").alias("source_key"),
        F.date_add(F.lit("2005-01-01").cast("date"), (F.col("id") % 80 * 91).cast("int")).alias("date"),
        *[F.rand(seed=10 + i).alias(f) for i, f in enumerate(FEATS)],
        F.rand(seed=99).alias("noise"),
    )
    df = df.withColumn("label", (F.col("f0") > 0.5) != (F.col("noise") < 0.05))
    return ML.materialize(df)


def test_seeded_fit_is_reproducible(spark, planted):
    a = ML.score(ML.train_forest(planted, FEATS, trees=10, max_depth=4), planted, FEATS)
    b = ML.score(ML.train_forest(planted.repartition(5), FEATS, trees=10, max_depth=4), planted, FEATS)
    ka = sorted((r["source_key"], r["probability_true"]) for r in a.select("source_key", "probability_true").collect())
    kb = sorted((r["source_key"], r["probability_true"]) for r in b.select("source_key", "probability_true").collect())
    assert ka == kb


def test_stratified_folds_are_balanced(spark, planted):
    folds = ML.stratified_folds(planted, 5).groupBy("label", "fold").count().collect()
    by_label = collections.defaultdict(list)
    for r in folds:
        by_label[r["label"]].append(r["count"])
    for sizes in by_label.values():
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_stratified_folds_follow_sklearn_allocation(spark):
    rows = [(str(i), f"2020-01-{i + 1:02d}", i >= 7) for i in range(12)]
    df = spark.createDataFrame(rows, "source_key string, date string, label boolean")
    out = {r["source_key"]: r["fold"] for r in ML.stratified_folds(df, 5).collect()}
    assert [out[str(i)] for i in range(7)] == [0, 0, 1, 1, 2, 3, 4]
    assert [out[str(i)] for i in range(7, 12)] == [0, 1, 2, 3, 4]


def test_permuted_copies_permute_one_column(spark, planted):
    test = planted.limit(200)
    copies = ML.permuted_copies(test, FEATS[:2], repeats=2)
    assert copies.count() == 200 * 2 * 2
    orig = sorted(r["f0"] for r in test.select("f0").collect())
    for rep in range(2):
        got = copies.where((F.col("pf") == "f0") & (F.col("rep") == rep))
        assert sorted(r["f0"] for r in got.select("f0").collect()) == orig
        unchanged = got.join(test.select("source_key", F.col("f1").alias("o1")), "source_key").where("f1 != o1").count()
        assert unchanged == 0


def test_tree_summary_reads_saved_nodes(spark, planted, tmp_path):
    model = ML.train_forest(planted, FEATS, trees=3, max_depth=3)
    path = str(tmp_path / "model")
    model.write().overwrite().save(path)
    out = ML.tree_summary(spark, path, FEATS, trees=2, depth=2).toPandas()
    assert set(out["tree"]) == {0, 1} and out["depth"].max() <= 2
    assert (out[out["depth"] == 0]["side"] == "root").all()
    shares = out["share_false"] + out["share_true"]
    assert ((shares - 1).abs() < 1e-9).all()
    assert out[~out["is_leaf"]]["feature"].isin(FEATS).all()


def test_small_nodes_are_not_split(spark, planted, tmp_path):
    free = ML.train_forest(planted, FEATS, trees=5, max_depth=8)
    model = ML.train_forest(planted, FEATS, trees=5, max_depth=8, min_split=60)
    model.save(str(tmp_path / "model"))
    nodes = {(r.tree, r.node): r for r in ML.tree_nodes(spark, str(tmp_path / "model")).collect()}
    assert all(r.left < 0 or r.n_rows >= 60 for r in nodes.values())
    assert any(r.left >= 0 for r in nodes.values()) and model.totalNumNodes < free.totalNumNodes
    assert ML.with_min_split(free, 2) is free
    scored = ML.score(model, planted, FEATS)
    assert scored.agg(ML.accuracy(scored).alias("a")).first()["a"] > 0.9


def test_candidates_are_earlier_rows_and_the_election_cycle(spark):
    quarters = [dt.date(2019 + k // 4, 3 * (k % 4) + 1, 1) for k in range(9)]
    values = {(t, d): float(100 * t + k) for t in (1, 2) for k, d in enumerate(quarters) if (t, k) != (2, 3)}
    rows = [(f"K{t}", f"T{t}", d, *[v] * len(FE.BACKTEST_FEATURES)) for (t, d), v in values.items()]
    frame = spark.createDataFrame(rows, "source_key string, ticker string, date date, " + ", ".join(f"{f} double" for f in FE.BACKTEST_FEATURES))
    got, sets = FE.with_candidates(frame)
    assert {k: len(v) for k, v in sets.items()} == {"none": 0, "lags": 16, "cycle": 1, "both": 17}
    f = FE.BACKTEST_FEATURES[0]
    for r in got.collect():
        earlier = [v for (t, d), v in sorted(values.items()) if f"T{t}" == r["ticker"] and d < r["date"]]
        assert (r[f"{f}_lag1"], r[f"{f}_lag4"]) == (earlier[-1] if earlier else None, earlier[-4] if len(earlier) > 3 else None)
        assert r["cycle"] == {2019: 3, 2020: 0, 2021: 1}[r["date"].year]


def test_candidate_sets_see_the_same_rows(spark, sf001):
    rows = MP.candidate_features(spark, sf001, trees=10).collect()
    assert [(r["candidate"], r["n_features"]) for r in rows] == [("none", 8), ("lags", 24), ("cycle", 9), ("both", 25)]
    assert len({(r["n_train"], r["n_test"]) for r in rows}) == 1 and rows[0]["n_test"] > 0
    assert all(0 <= r[c] <= 1 for r in rows for c in ("auc_hard", "auc_prob"))
