"""Evaluation and portfolio jobs driven by a transparent rule prediction.

The rule predicts outperformance when a company's revenue grew year on year
(revenue YoY change > 0).  Its score is that change.  Because the rule needs
no fitted model, every metric and ledger built on it can be checked exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterline.operators import fundamentals as FU
from quarterline.operators import metrics as M
from quarterline.operators import panel as PN
from quarterline.operators import portfolio as PF
from quarterline.operators import prices as P
from quarterline.plans.panel import PanelInputs
from quarterline.sources.tables import Tables


def revenue_growth(dedup: DataFrame) -> DataFrame:
    """(source_key, date, revenue_yoy) from the forward-filled revenue series."""
    g = FU.pct_change(dedup.select("source_key", "date", "revenue"), ["revenue"], periods=(4,))
    return g.select("source_key", "date", F.col("revenue_yoypc").alias("revenue_yoy"))


def rule_scored(inputs: PanelInputs, threshold: float = 0.1) -> DataFrame:
    """Labelled rows with a non-null excess return, the rule prediction and its score."""
    labels = PN.training_labels(inputs.panel, threshold).where(F.col("excess_pts").isNotNull())
    rows = labels.join(revenue_growth(inputs.dedup), ["source_key", "date"], "left")
    return rows.withColumn("prediction", F.coalesce(F.col("revenue_yoy") > 0, F.lit(False)))


def _scored(spark, data_dir, threshold=0.1):
    return rule_scored(PanelInputs(spark, data_dir), threshold)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule predictions against labels: four counts with shares per true class."""
    return M.confusion_matrix(_scored(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and per-class precision, recall, F1 and support of the rule."""
    return M.classification_report(_scored(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """FPR and TPR of the revenue-growth score over all its thresholds."""
    return M.roc_curve(_scored(spark, data_dir), "revenue_yoy")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the hard rule and of the continuous score, with class counts."""
    scored = _scored(spark, data_dir).cache()
    hard = M.auc_hard(scored)
    rank = M.auc_rank(scored, "revenue_yoy").first()["auc"]
    return hard.select("auc_hard", F.lit(rank).cast("double").alias("auc_score"), "n_pos", "n_neg")


def class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean returns, label rate and revenue growth of rows predicted true and false."""
    scored = _scored(spark, data_dir).withColumn("label_value", F.col("label").cast("double"))
    prof = M.class_profile(scored.withColumnRenamed("label", "_lab").withColumnRenamed("label_value", "label"),
                           ["close_yoypc", "sp500_yoypc", "label", "revenue_yoy"])
    return prof


def period_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quarter, the rule's picks with mean pick and index returns."""
    return PF.period_picks(_scored(spark, data_dir))


def pick_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade count and mean returns of picked versus unpicked rows."""
    return PF.pick_summary(_scored(spark, data_dir))


def net_returns(spark: SparkSession, data_dir: str, fee: float = 0.0025, tax: float = 0.19) -> DataFrame:
    """Growth factors of each quarter's model and index return after costs."""
    return PF.net_returns(PF.period_picks(_scored(spark, data_dir)), fee, tax)


def portfolio_ledger(spark: SparkSession, data_dir: str, initial: float = 10000.0, increment: float = 3000.0,
                     fee: float = 0.0025, tax: float = 0.19) -> DataFrame:
    """Quarterly savings ledger of the rule's picks and of the index."""
    periods = PF.period_picks(_scored(spark, data_dir))
    returns = PF.with_costs(PF.strategy_returns(periods), initial, increment, fee, tax)
    return PF.portfolio_ledger(returns)


def annualized_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualised growth of both strategies and the model's lead in points."""
    return PF.annualized_performance(portfolio_ledger(spark, data_dir))


def drawdown_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deepest fall of the rule portfolio's and the index portfolio's value, with its quarters."""
    return PF.drawdowns(portfolio_ledger(spark, data_dir))


def cost_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule's ledger under every configured capital, increment, fee and tax, in one job.

    The configurations are a small fixed table, so each period row is
    expanded over them with an array instead of a join.
    """
    t = Tables(spark, data_dir)
    configs = t.backtest_runs.select("run_id", "initial_capital", "increment", "fee", "tax").collect()
    periods = PF.period_picks(_scored(spark, data_dir))
    scen = F.array(*[
        F.struct(F.lit(c["run_id"]).alias("run_id"), F.lit(float(c["initial_capital"])).alias("initial"),
                 F.lit(float(c["increment"])).alias("increment"), F.lit(float(c["fee"])).alias("fee"),
                 F.lit(float(c["tax"])).alias("tax"))
        for c in configs
    ])
    returns = PF.strategy_returns(periods).select("*", F.inline(scen))
    perf = PF.annualized_performance(PF.portfolio_ledger(returns, keys=["run_id"]), keys=["run_id"])
    return perf.groupBy("run_id").agg(
        F.first(F.col("capital")).alias("capital"),
        F.max(F.when(F.col("strategy") == "model", F.col("final_value"))).alias("model_final"),
        F.max(F.when(F.col("strategy") == "index", F.col("final_value"))).alias("index_final"),
        F.max(F.when(F.col("strategy") == "model", F.col("annual"))).alias("model_annual"),
        F.max(F.when(F.col("strategy") == "index", F.col("annual"))).alias("index_annual"),
    ).withColumn("outperformance_pts", F.lit(100.0) * (F.col("model_annual") - F.col("index_annual")))


def rule_picks(inputs: PanelInputs) -> tuple[DataFrame, DataFrame]:
    """(quarter, ticker) of the companies whose revenue grew, and the quarter of every panel row with a ticker."""
    rows = inputs.priced().join(revenue_growth(inputs.dedup), ["source_key", "date"], "left")
    return rows.where(F.col("revenue_yoy") > 0).select("quarter", "ticker"), rows.select("quarter")


def realized_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weight one-year return of each quarter's rule picks against the raw index close."""
    inputs = PanelInputs(spark, data_dir)
    picks, quarters = rule_picks(inputs)
    calendar = P.trading_calendar(inputs.daily)
    qprices = P.quarter_end_closes(inputs.daily, calendar).select("ticker", "quarter", "close")
    idx = P.index_daily(inputs.t.index_bars)
    qidx = P.quarter_calendar(calendar).join(idx, F.col("qend") == F.col("bar_date"), "left").select(
        "quarter", F.col("sp500_close").alias("index_close")
    )
    return PF.realized_return(picks, qprices, quarters, qidx)
