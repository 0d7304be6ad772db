"""Model jobs: train the outperformance forest, score, evaluate, tune and backtest.

All jobs start from the key-statistics table cleaned for modelling (complete
rows, infinities zeroed, extreme trailing P/E zeroed) with the inclusive
10-point label.  The cleaned rows are checkpointed once per job and every fit
and scoring pass reads the stored copy.  Results on real data are not
tradable: statements are used from their period end and splits leave no gap
for the one-year label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarterline.operators import features as FE
from quarterline.operators import metrics as M
from quarterline.operators import modeling as ML
from quarterline.operators import panel as PN
from quarterline.operators import portfolio as PF
from quarterline.operators import prices as P
from quarterline.operators import trees as TR
from quarterline.operators.deep_forest import DeepForest
from quarterline.plans.panel import PanelInputs
from quarterline.session import work_dir
from quarterline.sources.tables import Tables

#: Training rows per partition of a fit whose partitions follow the size of its table.
ROWS_PER_PARTITION = 20_000
SCORED_COLUMNS = ["source_key", "date", "ticker", "label", "prediction", "probability_true", "probability_false"]


class ModelData:
    """Cleaned, labelled and chronologically split key statistics of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, threshold: float = 0.1, test_size: float = 0.2):
        self.spark = spark
        self.inputs = PanelInputs(spark, data_dir, threshold)
        rows = FE.model_rows(self.inputs.keystats(), threshold)
        rows = PN.chronological_split(rows.drop("quarter"), test_size)
        self.rows = ML.materialize(rows)
        self.train = self.rows.where("is_train")
        self.test = self.rows.where("not is_train")

    def fit(self, features=FE.BACKTEST_FEATURES, trees: int = 100, max_depth=None, min_leaf: float = 1.0,
            train: DataFrame | None = None):
        return ML.train_forest(self.train if train is None else train, features, trees, max_depth, min_leaf)


def _fit_and_score(spark, data_dir, features=FE.BACKTEST_FEATURES):
    data = ModelData(spark, data_dir)
    model = data.fit(features)
    return data, model, ML.score(model, data.test, features)


def score_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the forest on the training quarters, save it, and score every test row."""
    out_dir = out_dir or work_dir(spark, "score_panel")
    data, model, scored = _fit_and_score(spark, data_dir)
    model.save(f"{out_dir}/model")
    return scored.select(*SCORED_COLUMNS)


def model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, hard-prediction AUC and probability AUC on the test quarters."""
    _, _, scored = _fit_and_score(spark, data_dir)
    scored = ML.materialize(scored.select(*SCORED_COLUMNS))
    prob = M.auc_rank(scored, "probability_true").first()["auc"]
    hard = M.auc_hard(scored)
    acc = scored.agg(ML.accuracy(scored).alias("accuracy"), F.count(F.lit(1)).alias("n_test")).first()
    both = (hard.select("auc_hard", "n_pos", "n_neg").first())
    valid = both["n_pos"] > 0 and both["n_neg"] > 0
    row = (acc["accuracy"] if valid else None, both["auc_hard"], prob if valid else None, acc["n_test"])
    return spark.createDataFrame([row], "accuracy double, auc_hard double, auc_prob double, n_test bigint")


def impurity_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised impurity decrease per feature, ranked."""
    data = ModelData(spark, data_dir)
    model = data.fit()
    return ML.ranked_importance(spark, model, FE.BACKTEST_FEATURES)


def permutation_importance(spark: SparkSession, data_dir: str, repeats: int = 5) -> DataFrame:
    """Mean and spread of the test accuracy lost when one feature's values are shuffled."""
    data, model, scored = _fit_and_score(spark, data_dir)
    base = scored.agg(ML.accuracy(scored).alias("a")).first()["a"]
    feats = FE.BACKTEST_FEATURES
    copies = ML.permuted_copies(data.test.select("source_key", "date", "label", *feats), feats, repeats)
    rescored = ML.score(model, copies, feats)
    per_rep = rescored.groupBy("pf", "rep").agg(ML.accuracy(rescored).alias("acc"))
    drops = per_rep.withColumn("drop", F.lit(base) - F.col("acc"))
    return drops.groupBy(F.col("pf").alias("feature")).agg(
        F.avg("drop").alias("mean_drop"), F.stddev_pop("drop").alias("std_drop")
    )


def cross_validate(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Stratified, unshuffled k-fold accuracy of the forest over the test rows."""
    data = ModelData(spark, data_dir)
    feats = FE.BACKTEST_FEATURES
    rows = ML.materialize(ML.stratified_folds(data.test, folds))
    def one_fold(k):
        model = ML.train_forest(rows.where(F.col("fold") != k), feats)
        held = ML.score(model, rows.where(F.col("fold") == k), feats)
        r = held.agg(F.count(F.lit(1)).alias("n"), ML.accuracy(held).alias("a")).first()
        return (k, r["n"], r["a"])

    out = ML.fit_many([lambda k=k: one_fold(k) for k in range(folds)])
    return spark.createDataFrame(out, "fold int, n_rows bigint, accuracy double")


def tree_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top two levels of the first ten trees: split feature, threshold and class shares per node."""
    out_dir = out_dir or work_dir(spark, "tree_summary")
    data = ModelData(spark, data_dir)
    model = data.fit()
    model.save(f"{out_dir}/model")
    return ML.top_levels(DeepForest.load(spark, f"{out_dir}/model").nodes(), FE.BACKTEST_FEATURES)


def prediction_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of the test rows' outperformance probability."""
    _, _, scored = _fit_and_score(spark, data_dir)
    return M.histogram(scored, "probability_true", 10)


def feature_sweep(spark: SparkSession, data_dir: str, top: int = 15, least: int = 6,
                  out_dir: str | None = None) -> DataFrame:
    """Rank all 47 features once, refit on the top 15 down to 6, and report each set's AUC."""
    out_dir = out_dir or work_dir(spark, "feature_sweep")
    data = ModelData(spark, data_dir)
    full = data.fit(FE.FEATURES)
    order = ML.top_features(ML.impurity_importance(full, FE.FEATURES), len(FE.FEATURES))
    results = []

    def auc_of(model, feats):
        s = ML.score(model, data.test, feats)
        return M.auc_hard(s).first()["auc_hard"]

    results.append((len(FE.FEATURES), order, auc_of(full, FE.FEATURES)))

    def fit_top(k):
        feats = order[:k]
        return (k, feats, auc_of(data.fit(feats), feats))

    results += ML.fit_many([lambda k=k: fit_top(k) for k in range(top, least - 1, -1)])
    out = spark.createDataFrame(results, "n_features int, features array<string>, auc double")
    out.write.mode("overwrite").parquet(f"{out_dir}/sweep")
    return spark.read.parquet(f"{out_dir}/sweep")


def feature_correlation(spark: SparkSession, data_dir: str, threshold: float = 0.1) -> DataFrame:
    """Spearman's rank correlation of every pair of the 47 key statistics and the one-year excess return."""
    rows = FE.model_rows(PanelInputs(spark, data_dir).keystats("ticker"), threshold, pe_bound=None)
    rows = ML.materialize(rows.withColumn("excess_return", F.col("close_yoypc") - F.col("sp500_yoypc")))
    return M.rank_correlations(rows, [*FE.FEATURES, "excess_return"])


def candidate_features(spark: SparkSession, data_dir: str, threshold: float = 0.1, test_size: float = 0.2, trees: int = 100, max_depth: int = 5,
                       min_leaf: int = 2, min_split: int = 5) -> DataFrame:
    """Whether the forest gains from lagged statistics, the presidential cycle or both.

    All sets are fitted and tested on the same rows: those that have every lag.
    """
    ks, sets = FE.with_candidates(PanelInputs(spark, data_dir, threshold).keystats("ticker"))
    rows = ML.materialize(PN.chronological_split(FE.model_rows(ks, threshold).drop("quarter"), test_size))
    train, test = rows.where("is_train"), rows.where("not is_train")
    n_train, n_test = train.count(), test.count()
    both_labels = train.select("label").distinct().count() == 2

    def gain(name: str) -> tuple:
        feats = [*FE.BACKTEST_FEATURES, *sets[name]]
        aucs = (None, None)
        if both_labels:
            model = ML.train_forest(train, feats, trees, max_depth, min_leaf, partitions=1 + n_train // ROWS_PER_PARTITION, min_split=min_split)
            scored = ML.materialize(ML.score(model, test, feats).select("label", "prediction", "probability_true"))
            aucs = (M.auc_hard(scored).first()["auc_hard"], M.auc_rank(scored, "probability_true").first()["auc"])
        return name, len(feats), n_train, n_test, *aucs

    return spark.createDataFrame(ML.fit_many([lambda name=name: gain(name) for name in sets]),
                                 "candidate string, n_features int, n_train bigint, n_test bigint, auc_hard double, auc_prob double")


GRID = {"max_depth": [5, 10, 15], "min_split": [2, 5, 10], "min_leaf": [1, 2, 4], "trees": [50, 100, 200]}


def grid_search(spark: SparkSession, data_dir: str, folds: int = 3, parallelism: int = 4,
                out_dir: str | None = None) -> DataFrame:
    """3-fold cross-validated accuracy of every forest setting on the training quarters.

    Only the minimum leaf size changes how a forest grows.  For each one and each
    fold the deepest and largest forest is grown on the executors, and the forests
    of all other settings are read off its trees there.  Ties fall to the
    smaller depth, split, leaf and tree count.  The best setting is refitted
    on all training rows and saved.
    """
    out_dir = out_dir or work_dir(spark, "grid_search")
    data = ModelData(spark, data_dir)
    feats = FE.BACKTEST_FEATURES
    train = ML.materialize(ML.stratified_folds(data.train, folds))
    settings = [TR.Setting(d, s, t) for d in GRID["max_depth"] for s in GRID["min_split"] for t in GRID["trees"]]

    def accuracies(leaf: int, fold: int) -> dict:
        grown = DeepForest.fit(train.where(F.col("fold") != fold), feats, max(GRID["trees"]), max(GRID["max_depth"]), leaf, seed=ML.SEED)
        grown.save(f"{out_dir}/forests/leaf-{leaf}-fold-{fold}")
        found = TR.count_correct_on_executors(train.where(F.col("fold") == fold), grown, settings)
        return {(*s[:2], leaf, s.trees): right / n for s, (n, right) in found.items()}

    scored = ML.fit_many([lambda leaf=leaf, fold=fold: accuracies(leaf, fold) for leaf in GRID["min_leaf"] for fold in range(folds)], parallelism)
    rows = []
    for s in settings:
        for leaf in GRID["min_leaf"]:
            key = (s.max_depth, s.min_split, leaf, s.trees)
            found = [a[key] for a in scored if key in a]
            rows.append((*key, sum(found) / len(found) if found else None))
    best = min(rows, key=lambda r: (-(r[4] or 0.0), *r[:4]))
    depth, split, leaf, trees, _ = best
    DeepForest.fit(data.train, feats, trees, depth, leaf, split, ML.SEED).save(f"{out_dir}/best_model")
    return spark.createDataFrame([(*r, r == best) for r in rows],
                                 "max_depth int, min_split int, min_leaf int, trees int, mean_accuracy double, is_best boolean")


def _run_split(rows: DataFrame, run) -> DataFrame:
    """Adds is_test for one backtest configuration."""
    if run["split_kind"] == "chronological":
        return PN.chronological_split(rows.drop("quarter", "position", "n_quarters", "is_train"),
                                      run["test_size"]).withColumn("is_test", ~F.col("is_train"))
    if run["shuffle"]:
        return PN.random_split(rows, run["test_size"], ML.SEED)
    return PN.ordered_tail_split(rows, run["test_size"])


def backtest_runs_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every configured run: split, fit, predict, then AUC, picks and growth after costs.

    Scored test rows of all runs are written under their run_id, then the
    per-quarter ledgers of all runs are computed in one grouped job and
    written as well.
    """
    out_dir = out_dir or work_dir(spark, "backtest_runs_report")
    t = Tables(spark, data_dir)
    runs = t.backtest_runs.collect()
    inputs = PanelInputs(spark, data_dir)
    ks = ML.materialize(inputs.keystats())
    def run_one(run):
        rows = FE.model_rows(ks, run["threshold"])
        split = ML.materialize(_run_split(rows, run))
        feats = list(run["features"]) or FE.FEATURES
        model = ML.train_forest(split.where(~F.col("is_test")), feats, run["trees"], run["max_depth"], run["min_leaf"],
                                min_split=int(run["min_split"] or 2))
        scored = ML.score(model, split.where("is_test"), feats).select(
            F.lit(run["run_id"]).alias("run_id"), *SCORED_COLUMNS, "close_yoypc", "sp500_yoypc"
        )
        scored.write.mode("overwrite").parquet(f"{out_dir}/scored/run_id={run['run_id']}")

    ML.fit_many([lambda r=run: run_one(r) for run in runs])
    stored = spark.read.parquet(f"{out_dir}/scored").schema
    stored["run_id"].dataType = T.StringType()  # an id such as 001 is not a number
    scored = spark.read.schema(stored).parquet(f"{out_dir}/scored").where(F.col("run_id").isin([r["run_id"] for r in runs]))
    costs = F.broadcast(t.backtest_runs.select(
        "run_id", F.col("initial_capital").alias("initial"), "increment", "fee", "tax"))
    periods = PF.period_picks(scored, keys=["run_id"])
    returns = PF.strategy_returns(periods, keys=["run_id"]).join(costs, "run_id", "inner")
    ledger = PF.portfolio_ledger(returns, keys=["run_id"])
    ledger.write.mode("overwrite").partitionBy("run_id").parquet(f"{out_dir}/ledger")
    perf = PF.annualized_performance(spark.read.schema(ledger.schema).parquet(f"{out_dir}/ledger"), keys=["run_id"])
    annual = perf.groupBy("run_id").agg(
        F.max(F.when(F.col("strategy") == "model", F.col("annual"))).alias("model_annual"),
        F.max(F.when(F.col("strategy") == "index", F.col("annual"))).alias("index_annual"),
    )
    stats = scored.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count(F.when(F.col("prediction"), 1)).alias("n_picks"),
        F.count(F.when(F.col("label") & F.col("prediction"), 1)).alias("tp"),
        F.count(F.when(F.col("label"), 1)).alias("pos"),
        F.count(F.when(~F.col("label") & ~F.col("prediction"), 1)).alias("tn"),
        F.count(F.when(~F.col("label"), 1)).alias("neg"),
    )
    auc = F.when((F.col("pos") > 0) & (F.col("neg") > 0), (F.col("tp") / F.col("pos") + F.col("tn") / F.col("neg")) / 2)
    return stats.join(annual, "run_id", "left").select(
        "run_id", auc.alias("auc"), "n_test", "n_picks", "model_annual", "index_annual",
        (F.lit(100.0) * (F.col("model_annual") - F.col("index_annual"))).alias("outperformance_pts"),
    )


def predict_picks(spark: SparkSession, data_dir: str, quarters: list[str] | None = None,
                  cutoff: str = "2023-09-30", threshold: float = 0.1, out_dir: str | None = None) -> DataFrame:
    """Train on in-sample quarters, list each requested quarter's picks and their realised return.

    Requested quarters default to every quarter after the cutoff.  Their rows
    are scored even without forward returns.  The realised return compares
    quarter-end closes one year apart; the index return uses the adjusted
    benchmark close.  Both are null when nothing is picked.
    """
    out_dir = out_dir or work_dir(spark, "predict_picks")
    inputs = PanelInputs(spark, data_dir, threshold)
    ks = ML.materialize(inputs.keystats())
    feats = FE.PREDICTION_FEATURES
    train = FE.model_rows(ks.where(F.col("date") <= F.to_date(F.lit(cutoff))), threshold)
    model = ML.train_forest(ML.materialize(train), feats)
    if quarters is None:
        quarters = sorted(r["quarter"] for r in ks.where(F.col("date") > F.to_date(F.lit(cutoff)))
                          .select("quarter").distinct().collect())
    wanted = spark.createDataFrame([(q,) for q in quarters], "quarter string")
    scored = ML.score(model, FE.scoring_rows(ks, quarters, threshold), feats)
    picks = scored.where("prediction").select("quarter", "ticker").distinct()

    calendar = P.trading_calendar(inputs.daily)
    qclose = P.quarter_end_closes(inputs.daily, calendar).select("ticker", "quarter", "close")
    idx = P.index_daily(inputs.t.index_bars)
    qidx = P.quarter_calendar(calendar).join(idx, F.col("qend") == F.col("bar_date"), "left").select(
        "quarter", F.col("sp500_adj").alias("index_close"))
    rr = PF.realized_return(picks, qclose, wanted, qidx)
    lists = picks.groupBy("quarter").agg(F.sort_array(F.collect_list("ticker")).alias("tickers"))
    out = wanted.join(lists, "quarter", "left").join(rr, "quarter", "left").select(
        "quarter",
        F.coalesce(F.col("tickers"), F.array().cast("array<string>")).alias("tickers"),
        F.coalesce(F.size("tickers"), F.lit(0)).cast("int").alias("n_picks"),
        "realized_return",
        F.when(F.size("tickers") > 0, F.col("index_return")).alias("index_return"),
    )
    out.write.mode("overwrite").parquet(f"{out_dir}/picks")
    return spark.read.parquet(f"{out_dir}/picks")
