"""Backtests without hindsight and the daily value of picks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterline.operators import backtesting as BT
from quarterline.operators import features as FE
from quarterline.operators import modeling as ML
from quarterline.operators import portfolio as PF
from quarterline.operators import prices as P
from quarterline.operators import trees as TR
from quarterline.plans.evaluation import rule_picks
from quarterline.plans.panel import PanelInputs
from quarterline.session import work_dir
from quarterline.sources.tables import Tables

#: Training rows per partition of a quarter's fit; most quarters are small, and a fit makes many short passes.
ROWS_PER_PARTITION = 20_000


def write_picks(spark: SparkSession, data_dir: str, out_dir: str, threshold: float = 0.1, trees: int = 100, max_depth: int = 5,
                min_leaf: int = 2, min_split: int = 5, quarters: list[str] | None = None, parallelism: int = 8) -> tuple[DataFrame, DataFrame]:
    """Score every quarter's rows with the forest of what was known by then.

    Returns the sizes of each quarter's tables and the scored rows, read back from ``out_dir``/picks.
    """
    inputs = PanelInputs(spark, data_dir, threshold)
    known = BT.with_known_quarter(inputs.priced()).select("source_key", "date", "known_quarter")
    rows = ML.materialize(FE.model_rows(inputs.keystats("ticker"), threshold).join(known, ["source_key", "date"]))
    sizes = BT.training_sizes(rows).where("n_true > 0 and n_false > 0")
    sizes = sizes.where(F.col("quarter").isin(list(quarters))) if quarters else sizes
    feats = FE.BACKTEST_FEATURES

    def fit(quarter: str, n_train: int) -> TR.Trees:
        path = f"{out_dir}/forests/{quarter}"
        model = ML.train_in_driver(rows.where(F.col("known_quarter") <= quarter), feats, trees, max_depth, min_leaf,
                                partitions=1 + n_train // ROWS_PER_PARTITION)
        model.write().overwrite().save(path)
        return TR.Trees.load(spark, path)

    known = {r["quarter"]: r["n_true"] + r["n_false"] for r in sizes.collect()}  # bounded by the time span
    forests = dict(zip(known, ML.fit_many([lambda q=q, n=n: fit(q, n) for q, n in known.items()], parallelism)))
    tested = rows.select("source_key", "ticker", "date", "quarter", "close_yoypc", "sp500_yoypc", "label", *feats)
    scored = TR.score_with_own_forest(tested, forests, feats, TR.Setting(max_depth, min_split, trees)).drop(*feats)
    scored.write.mode("overwrite").parquet(f"{out_dir}/picks")
    return sizes, spark.read.schema(scored.schema).parquet(f"{out_dir}/picks")


def walk_forward_backtest(spark: SparkSession, data_dir: str, out_dir: str | None = None, threshold: float = 0.1,
                          trees: int = 100, max_depth: int = 5, min_leaf: int = 2, min_split: int = 5,
                          initial: float = 10000.0, increment: float = 3000.0, fee: float = 0.0025, tax: float = 0.19,
                          quarters: list[str] | None = None, parallelism: int = 8) -> DataFrame:
    """Pick stocks in every quarter with a forest that knows only returns known by then.

    A row trains the forest of a quarter if the price that ends its one-year return
    lies in that quarter or before.  Quarters whose training rows lack one of the labels are
    left out.  ``quarters`` restricts the backtest.  Every pick is written to ``out_dir``/picks
    with its probability, next to the rows that were not picked.
    """
    out_dir = out_dir or work_dir(spark, "walk_forward_backtest")
    sizes, scored = write_picks(spark, data_dir, out_dir, threshold, trees, max_depth, min_leaf, min_split, quarters, parallelism)
    periods = ML.materialize(PF.period_picks(scored))
    ledger = PF.portfolio_ledger(PF.with_costs(PF.strategy_returns(periods), initial, increment, fee, tax))
    values = ledger.groupBy("quarter").agg(*(
        F.max(F.when(F.col("strategy") == s, F.col("value"))).alias(f"{s}_value") for s in ("model", "index")))
    return sizes.join(periods, "quarter").join(values, "quarter").select(
        "quarter", (F.col("n_true") + F.col("n_false")).alias("n_train"), "n_test", "n_picks", "pick_return", "index_return",
        "model_value", "index_value")


def _scored(spark: SparkSession, data_dir: str, backtest_dir: str | None, job: str) -> DataFrame:
    """The scored rows of an earlier backtest, or of a new one."""
    if backtest_dir:
        return spark.read.parquet(f"{backtest_dir}/picks")
    return write_picks(spark, data_dir, work_dir(spark, job))[1]


def sector_attribution(spark: SparkSession, data_dir: str, backtest_dir: str | None = None) -> DataFrame:
    """What the walk-forward picks gained over the average stock, split into sector bets and choice of stocks.

    ``backtest_dir`` is the ``out_dir`` of an earlier backtest; without it, one is run.
    """
    return BT.sector_attribution(_scored(spark, data_dir, backtest_dir, "sector_attribution"), Tables(spark, data_dir).symbols)


def pick_luck_test(spark: SparkSession, data_dir: str, backtest_dir: str | None = None, draws: int = 20_000, seed: int = 137) -> DataFrame:
    """How likely equally many stocks, drawn at random from the same quarters, do as well as the walk-forward picks.

    ``backtest_dir`` is the ``out_dir`` of an earlier backtest; without it, one is run.
    """
    return BT.pick_luck(_scored(spark, data_dir, backtest_dir, "pick_luck_test"), draws, seed)


def daily_pick_value(spark: SparkSession, data_dir: str, horizon: int = 4) -> DataFrame:
    """Day by day, what each quarter's picks by revenue growth are worth during their holding year, against the index."""
    inputs = PanelInputs(spark, data_dir)
    picks, quarters = rule_picks(inputs)
    days = BT.holding_days(inputs.calendar, quarters, horizon)
    index = BT.index_on_calendar(inputs.t.index_bars, inputs.calendar)
    return BT.daily_value(picks, P.forward_filled_prices(inputs.daily, inputs.calendar), days, index)
