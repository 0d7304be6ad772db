"""From stored statement pages to picks, stage by stage.

Every stage reads only what the one before it stored, so a run can start after any of
them.  A stage writes to a folder of its own run and is recorded when it is complete.
"""

from __future__ import annotations

import time
import uuid

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterline.operators import features as FE
from quarterline.operators import fundamentals as FU
from quarterline.operators import modeling as ML
from quarterline.operators import panel as PN
from quarterline.operators import prices as P
from quarterline.operators import statements as S
from quarterline.session import work_dir
from quarterline.sources.schemas import MEASURES
from quarterline.sources.tables import Tables
from quarterline.streaming.upsert import path_exists


class StageStore:
    """Tables of stages under one folder, with a record of those that are complete."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.run = spark, folder, uuid.uuid4().hex[:12]

    def path(self, stage: str, part: str) -> str:
        """Where this run writes a part of a stage."""
        return f"{self.folder}/{stage}/{self.run}/{part}"

    def write(self, stage: str, part: str, df: DataFrame) -> None:
        df.write.parquet(self.path(stage, part))

    def complete(self, stage: str) -> None:
        row = [(stage, f"{self.folder}/{stage}/{self.run}", time.time())]
        self.spark.createDataFrame(row, "stage string, path string, at double").coalesce(1).write.mode("append").parquet(f"{self.folder}/record")

    def latest(self, stage: str) -> str:
        """Folder of the latest complete run of a stage."""
        if path_exists(self.spark, f"{self.folder}/record"):
            found = self.spark.read.parquet(f"{self.folder}/record").where(F.col("stage") == stage).agg(F.max_by("path", "at")).first()[0]
            if found:
                return found
        raise ValueError(f"stage {stage!r} is not complete in {self.folder}")

    def read(self, stage: str, part: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.latest(stage)}/{part}")


def store_fundamentals(store: StageStore, data_dir: str, **_) -> None:
    """Statements of all companies from their latest pages; pages without data are set aside."""
    pages = Tables(store.spark, data_dir).statement_pages
    store.write("fundamentals", "set_aside", S.fetch_status(pages).where("status != 'success'"))
    store.write("fundamentals", "rows", S.fundamentals_wide(S.fundamentals_from_pages(pages.where(S.is_statement_url()))))


def store_panel(store: StageStore, data_dir: str, threshold: float, **_) -> None:
    """The quarterly panel with the measures and trend flags that the key statistics need."""
    t = Tables(store.spark, data_dir)
    dedup = P.materialize(FU.dedup_fundamentals(store.read("fundamentals", "rows")))
    daily = P.stored_daily_closes(t.quotes)
    calendar = P.trading_calendar(daily)
    panel = PN.panel_from_parts(dedup, PN.ticker_map(t.symbols), daily, calendar, t.index_bars, threshold)
    flags = FE.trend_flags(P.forward_filled_prices(daily, calendar))
    rows = panel.join(dedup.select("source_key", "date", *MEASURES), ["source_key", "date"]).join(flags, ["ticker", "quarter"], "left")
    store.write("panel", "rows", rows)


def store_keystats(store: StageStore, **_) -> None:
    """The 47 key statistics per ticker and quarter."""
    rows = store.read("panel", "rows")
    flags = rows.where("ticker is not null").groupBy("ticker", "quarter").agg(*(F.max(f).alias(f) for f in FE.TREND_FLAGS))
    stats = FE.keystats(rows.select(*PN.PANEL_COLUMNS), rows.select("source_key", "date", *MEASURES), flags, "ticker")
    store.write("keystats", "rows", stats)


def store_model(store: StageStore, threshold: float, cutoff: str, trees: int, max_depth: int, min_leaf: int, min_split: int, **_) -> None:
    """The forest of the rows up to the cutoff, and the later rows that it is to score."""
    stats = store.read("keystats", "rows")
    early = F.col("date") <= F.to_date(F.lit(cutoff))
    train = ML.materialize(FE.model_rows(stats.where(early), threshold))
    if train.select("label").distinct().count() == 2:
        model = ML.train_in_driver(train, FE.PREDICTION_FEATURES, trees, max_depth, min_leaf, min_split=min_split)
        model.save(store.path("model", "forest"))
    share = train.agg(F.coalesce(F.avg(F.col("label").cast("double")), F.lit(0.0)).alias("share"))
    store.write("model", "base_rate", share)
    store.write("model", "to_score", FE.scoring_rows(stats.where(~early), threshold=threshold))


def store_picks(store: StageStore, **_) -> None:
    """Probability and prediction of every later row.  Without both labels to learn from, that is the base rate."""
    rows, forest = store.read("model", "to_score"), f"{store.latest('model')}/forest"
    if path_exists(store.spark, forest):
        scored = ML.score(RandomForestClassificationModel.load(forest), rows, FE.PREDICTION_FEATURES)
    else:
        share = store.read("model", "base_rate").first()["share"]
        scored = rows.withColumns({"probability_true": F.lit(share), "prediction": F.lit(share > 0.5)})
    store.write("picks", "rows", scored.select(
        "source_key", "date", "quarter", "ticker", "close", F.col("probability_true").alias("probability"), "prediction"))


STAGES = {"fundamentals": store_fundamentals, "panel": store_panel, "keystats": store_keystats, "model": store_model, "picks": store_picks}


def picks_from_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None, start_after: str | None = None,
                     cutoff: str = "2023-09-30", threshold: float = 0.1, trees: int = 100, max_depth: int = 5,
                     min_leaf: int = 2, min_split: int = 5) -> DataFrame:
    """Stored pages and prices -> fundamentals, panel, key statistics, model and scored rows after the cutoff.

    With ``start_after`` the named stage is taken from ``out_dir``, and nothing that
    precedes it is read.
    """
    store = StageStore(spark, out_dir or work_dir(spark, "picks_from_pages"))
    names = list(STAGES)
    for name in names[names.index(start_after) + 1 if start_after else 0:]:
        STAGES[name](store, data_dir=data_dir, threshold=threshold, cutoff=cutoff, trees=trees, max_depth=max_depth,
                     min_leaf=min_leaf, min_split=min_split)
        store.complete(name)
    return store.read("picks", "rows")
