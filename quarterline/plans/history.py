"""Jobs over the history of the quarterly panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterline.operators import history as H
from quarterline.operators import panel as PN
from quarterline.operators.fundamentals import prepare_fundamentals
from quarterline.session import work_dir
from quarterline.sources.tables import Tables


def point_in_time_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None, threshold: float = 0.1) -> DataFrame:
    """Write every version of the quarterly panel with the days on which it held, and return that table.

    ``panel_as_of`` reads the panel of a single day from it.
    """
    out_dir = out_dir or work_dir(spark, "point_in_time_panel")
    t = Tables(spark, data_dir)
    keys = prepare_fundamentals(t.fundamentals).select("source_key", "date").distinct()
    versions = H.panel_versions(keys, PN.ticker_map(t.symbols), t.quotes, t.index_bars, threshold)
    versions.write.mode("overwrite").parquet(f"{out_dir}/versions")
    return spark.read.schema(versions.schema).parquet(f"{out_dir}/versions")


def panel_on_day(spark: SparkSession, data_dir: str, day: str) -> DataFrame:
    """The panel of one day from the stored versions, ``data_dir`` being the ``out_dir`` of ``point_in_time_panel``."""
    return H.panel_as_of(spark.read.parquet(f"{data_dir}/versions"), day)
