"""Streaming jobs over the price feed: daily closes, quarter-end closes, load monitoring.

The feed arrives in load order with late rows (up to weeks after the print),
re-deliveries and corrections.  Nothing is dropped for lateness: instead of
windowed state with a watermark, each micro-batch is merged into keyed
tables by idempotent rules, so the final tables equal the batch computation
over all rows received, in any arrival order.  Restarts resume from the
stream checkpoint; a replayed batch merges to the same result.  Which prints were
counted is kept as keyed state of the stream, one short entry per print, on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterline.functions import quarter_label, utc_date
from quarterline.sources.schemas import QUOTES
from quarterline.streaming.upsert import overwrite_batch, upsert_partitions

MICROS_PER_DAY = 86_400_000_000


def quote_stream(spark: SparkSession, source_dir: str, pattern: str = "quotes*.parquet",
                 max_files: int | None = None) -> DataFrame:
    """The price feed as a stream of Parquet files, read with the declared schema.

    ``pattern`` names files, or folders of files as Spark writes them, in ``source_dir``.
    """
    r = spark.readStream.schema(QUOTES)
    if max_files:
        r = r.option("maxFilesPerTrigger", int(max_files))
    return r.parquet(f"{source_dir.rstrip('/')}/{pattern}")


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(stream: DataFrame, handler, checkpoint: str):
    """Run to the end of what is there, with state that is kept on disk instead of in executor memory."""
    conf, before = stream.sparkSession.conf, stream.sparkSession.conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, ON_DISK)
    try:
        q = (
            stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start()
        )
        q.awaitTermination()
    finally:
        conf.set(STATE_STORE, before) if before else conf.unset(STATE_STORE)
    return q


# ---- daily closes ---------------------------------------------------------------------------

def new_prints(stream: DataFrame) -> DataFrame:
    """The feed without valid prints that were delivered before.

    Invalid rows all stay; the place in its file tells each apart from its copies.
    """
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    once = F.when(valid_quote(), F.col("quote_id")).otherwise(place)
    keyed = stream.withColumns({"_valid": F.coalesce(valid_quote(), F.lit(False)), "_once": once, "_day": utc_date("quoted_at")})
    return keyed.dropDuplicates(["_valid", "_once", "ticker", "_day"]).drop("_valid", "_once", "_day")


def _daily_best(batch: DataFrame, batch_id: int) -> DataFrame:
    """Per ticker-day of a batch: the winning valid print and the number of new prints."""
    best = F.max(F.struct("quoted_at", "loaded_at", "quote_id", "close", "adj_close"))
    return batch.groupBy("ticker", utc_date("quoted_at").alias("trade_date")).agg(
        best.alias("best"), F.count("*").alias("added")
    ).withColumns({"earlier": F.lit(0).cast("long"), "batch_id": F.lit(int(batch_id)).cast("long"),
                   "trade_month": F.date_format("trade_date", "yyyy-MM")})


def _merge_daily(rows: DataFrame) -> DataFrame:
    """Newest state per ticker-day: prints ``added`` by its latest batch and by all ``earlier`` ones.

    A batch that is replayed has the id of the stored one and replaces its count.
    """
    newest = F.max("batch_id").over(Window.partitionBy("ticker", "trade_date"))
    last = F.col("batch_id") == F.col("_newest")
    return rows.withColumn("_newest", newest).groupBy("ticker", "trade_date", "trade_month").agg(
        F.max("best").alias("best"), F.max(F.when(last, F.col("added"))).alias("added"),
        F.max(F.when(last, F.col("earlier")).otherwise(F.col("earlier") + F.col("added"))).alias("earlier"),
        F.max("batch_id").alias("batch_id"))


def valid_quote():
    """A print counts for the daily close when its adjusted close is positive."""
    return F.col("adj_close").isNotNull() & (F.col("adj_close") > 0)


def run_daily_closes(spark: SparkSession, source_dir: str, table: str, quarantine: str, checkpoint: str,
                     pattern: str = "quotes*.parquet", max_files: int | None = None):
    """Stream the feed into the daily close table, keyed by (ticker, trade_date).

    Invalid rows (null or non-positive adj_close) go to ``quarantine``,
    partitioned by batch.  The table is partitioned by trade month.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        overwrite_batch(batch.where(~F.coalesce(valid_quote(), F.lit(False))), quarantine, batch_id)
        upsert_partitions(_daily_best(batch.where(valid_quote()), batch_id), table, "trade_month", _merge_daily)
        batch.unpersist()

    return _run(new_prints(quote_stream(spark, source_dir, pattern, max_files)), handle, checkpoint)


def read_daily_closes(spark: SparkSession, table: str) -> DataFrame:
    t = spark.read.parquet(table)
    return t.select(
        "ticker", "trade_date", F.col("best.close").alias("close"), F.col("best.adj_close").alias("adj_close"),
        F.col("best.quote_id").alias("quote_id"), (F.col("earlier") + F.col("added")).alias("n_prints"),
    )


# ---- quarter-end closes ---------------------------------------------------------------------

def _quarter_best(batch: DataFrame) -> DataFrame:
    day = utc_date("quoted_at")
    best = F.max(F.struct(day.alias("day"), "quoted_at", "loaded_at", "quote_id", "adj_close"))
    return batch.groupBy("ticker", quarter_label(day).alias("quarter")).agg(best.alias("best")).withColumn(
        "year", F.substring("quarter", 1, 4)
    )


def _merge_quarter(rows: DataFrame) -> DataFrame:
    return rows.groupBy("ticker", "quarter", "year").agg(F.max("best").alias("best"))


def run_quarter_end_closes(spark: SparkSession, source_dir: str, table: str, checkpoint: str,
                           pattern: str = "quotes*.parquet", max_files: int | None = None):
    """Stream the feed into the quarter-end close table keyed by (ticker, quarter).

    The kept print is the latest day's winning print; a late row or a
    correction replaces it when it wins by the same rule.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = _quarter_best(batch.where(F.col("adj_close").isNotNull()))
        upsert_partitions(rows, table, "year", _merge_quarter)

    return _run(quote_stream(spark, source_dir, pattern, max_files), handle, checkpoint)


def read_quarter_end_closes(spark: SparkSession, table: str) -> DataFrame:
    t = spark.read.parquet(table)
    return t.select("ticker", "quarter", F.col("best.day").alias("last_day"), F.col("best.adj_close").alias("close"))


# ---- load monitoring ------------------------------------------------------------------------

def late_quote_counts(stream: DataFrame) -> DataFrame:
    """Streaming aggregate per load day: rows, late rows and the largest lag in days.

    State holds one row per load day, so it is bounded by the length of the
    feed's history, not by its volume.
    """
    load_day = utc_date("loaded_at")
    lag = F.datediff(load_day, utc_date("quoted_at"))
    return stream.groupBy(load_day.alias("load_day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(lag > 1, 1)).alias("n_late"),
        F.coalesce(F.max(F.when(lag > 1, lag)), F.lit(0)).cast("int").alias("max_lag_days"),
    )


def run_late_quote_monitor(spark: SparkSession, source_dir: str, table: str, checkpoint: str,
                           pattern: str = "quotes*.parquet", max_files: int | None = None):
    """Maintain the per-load-day counts; updated days are upserted into ``table``."""
    counts = late_quote_counts(quote_stream(spark, source_dir, pattern, max_files)).withColumn(
        "load_year", F.year("load_day"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        def newest(rows):
            return rows.groupBy("load_day", "load_year").agg(
                F.max_by(F.struct("n_rows", "n_late", "max_lag_days"), F.col("_v")).alias("s")
            ).select("load_day", "load_year", "s.*", F.lit(0).alias("_v"))

        upsert_partitions(batch.withColumn("_v", F.lit(1)), table, "load_year", newest)

    q = (
        counts.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return q


def read_late_quote_monitor(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select("load_day", "n_rows", "n_late", "max_lag_days")
