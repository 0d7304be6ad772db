"""Jobs that load and keep the statements table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarterline.operators import fundamentals as FU
from quarterline.session import work_dir
from quarterline.sources import sinks
from quarterline.sources.schemas import MEASURES, measures_led_by
from quarterline.sources.tables import Tables

STATEMENTS_TABLE = T.StructType(
    [T.StructField("source_key", T.StringType()), T.StructField("date", T.DateType()),
     T.StructField("date_ticker", T.StringType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
    + [T.StructField("load_batch", T.StringType())]
)

HISTORY_TABLE = T.StructType(
    [T.StructField("date", T.DateType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
    + [T.StructField("source_key", T.StringType())]
)


def load_fundamentals_batch(batch: DataFrame, table: str, batch_id: str | None = None) -> None:
    """Append one batch of statement rows to the table at ``table`` (created if absent).

    Keys are trimmed, the company key is split off the composite key and NaN
    becomes null.  Loading the same batch again replaces its own rows; without a
    ``batch_id``, a batch is known by its content.
    """
    prep = FU.prepare_fundamentals(batch).select("source_key", "date", "date_ticker", *MEASURES)
    sinks.table_append(prep, table, batch_id)


def read_fundamentals_table(spark: SparkSession, table: str) -> DataFrame:
    lead = ["revenue", "netincome", "epsearningspershare", "sharesoutstanding", "bookvaluepershare"]
    return sinks.table_scan(spark, table, STATEMENTS_TABLE).select(
        "source_key", "date", "date_ticker", *measures_led_by(lead))


def load_fundamentals_table(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            batch_id: str | None = None) -> DataFrame:
    """Load the fundamentals table as one batch into the statements table and read it back."""
    out_dir = out_dir or work_dir(spark, "load_fundamentals_table")
    batch = Tables(spark, data_dir).fundamentals
    load_fundamentals_batch(batch, f"{out_dir}/statements", batch_id)
    return read_fundamentals_table(spark, f"{out_dir}/statements")


def write_statement_history(dedup: DataFrame, path: str) -> None:
    """One partition per company, replacing only companies present in ``dedup``."""
    rows = dedup.select("source_key", "date", *MEASURES)
    sinks.entity_partitioned_sink(rows, path, "source_key", sort_within=["date"])


def read_statement_history(spark: SparkSession, path: str) -> DataFrame:
    lead = ["revenue", "netincome", "totalassets"]
    return sinks.table_scan(spark, path, HISTORY_TABLE).select("source_key", "date", *measures_led_by(lead))


def statement_history_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each company's deduplicated statements as its own partition and read them back."""
    out_dir = out_dir or work_dir(spark, "statement_history_sink")
    dedup = FU.dedup_fundamentals(Tables(spark, data_dir).fundamentals)
    write_statement_history(dedup, f"{out_dir}/history")
    return read_statement_history(spark, f"{out_dir}/history")
