"""Incremental refresh of the stored quarterly panel as quotes and statement rows arrive.

State kept under one folder:

* ``daily``     daily closes per (ticker, date), partitioned by trade month
* ``calendar``  the trading dates seen so far
* ``keys``      statement keys (source_key, date), partitioned by key bucket
* ``panel``     the panel, partitioned by key bucket
* ``batches``   the log of applied batch ids

A batch merges its quotes into ``daily`` and its statement keys into
``keys``.  The affected companies are those with new statement rows, those
whose ticker's quarter-end closes changed, and - when the batch adds trading
dates that move a quarter's last date - every company with a row in that
quarter (its benchmark close moves).  Only their panel rows are recomputed
and merged.  The batch id is logged last, so a restart re-applies an
unfinished batch; every merge is idempotent, so that is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterline.functions import quarter_label, utc_date
from quarterline.operators import panel as PN
from quarterline.operators import prices as P
from quarterline.operators.fundamentals import prepare_fundamentals
from quarterline.session import materialize, work_dir
from quarterline.sources.tables import Tables
from quarterline.streaming.upsert import path_exists, upsert_partitions

BUCKETS = 64


def _bucket(col="source_key"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(BUCKETS)).cast("int")


class PanelRefresher:
    def __init__(self, spark: SparkSession, state_dir: str, symbols: DataFrame, index_bars: DataFrame,
                 threshold: float = 0.1):
        self.spark, self.dir, self.threshold = spark, state_dir, threshold
        self.tmap = PN.ticker_map(symbols).persist()
        self.index_bars = index_bars

    # -- stored state ---------------------------------------------------------------------------
    def _read(self, name, schema=None):
        path = f"{self.dir}/{name}"
        if not path_exists(self.spark, path):
            return None
        r = self.spark.read
        if schema is not None:
            r = r.schema(schema)
        return r.parquet(path)

    def applied(self) -> set[str]:
        log = self._read("batches")
        return set() if log is None else {r["batch_id"] for r in log.select("batch_id").collect()}

    def panel(self) -> DataFrame:
        return self._read("panel").select(*PN.PANEL_COLUMNS)

    # -- one batch ------------------------------------------------------------------------------
    def apply(self, batch_id: str, quotes: DataFrame | None, fundamentals: DataFrame | None) -> bool:
        """Apply one batch unless the log shows it was applied; returns whether it ran."""
        if batch_id in self.applied():
            return False
        # Which companies changed is seen by comparing closes before and after the merge.  A run that stopped in
        # between has lost that difference, so all companies a batch can touch are noted first and used on replay.
        noted = f"{self.dir}/started/{batch_id}"
        affected = []
        if path_exists(self.spark, f"{noted}/_SUCCESS"):
            affected.append(self.spark.read.schema("source_key string").parquet(noted))
        else:
            self._touchable(quotes, fundamentals).write.mode("overwrite").parquet(noted)
        if quotes is not None:
            affected.append(self._merge_quotes(quotes))
        if fundamentals is not None:
            affected.append(self._merge_keys(fundamentals))
        keys_now = self._read("keys")
        if keys_now is not None and affected:
            touched = affected[0]
            for a in affected[1:]:
                touched = touched.unionByName(a)
            self._refresh(touched.distinct())
        self.spark.createDataFrame([(batch_id,)], "batch_id string").write.mode("append").parquet(
            f"{self.dir}/batches")
        return True

    def _touchable(self, quotes: DataFrame | None, fundamentals: DataFrame | None) -> DataFrame:
        """Every company whose panel rows can change with a batch."""
        found = self.tmap.select("source_key").limit(0)
        if fundamentals is not None:
            found = found.unionByName(prepare_fundamentals(fundamentals).select("source_key"))
        if quotes is not None:
            found = found.unionByName(self.tmap.join(quotes.select("ticker").distinct(), "ticker", "left_semi").select("source_key"))
            keys = self._read("keys")
            if keys is not None:  # a new last trading day moves the quarter end of all companies
                dates = quotes.select(quarter_label(utc_date("quoted_at")).alias("quarter")).distinct()
                found = found.unionByName(keys.withColumn("quarter", quarter_label("date")).join(
                    F.broadcast(dates), "quarter", "left_semi").select("source_key"))
        return found.distinct()

    def _quarter_closes(self, tickers: DataFrame) -> DataFrame | None:
        daily = self._read("daily")
        cal = self._read("calendar")
        if daily is None:
            return None
        daily = daily.join(tickers, "ticker", "left_semi").select(
            "ticker", "date", F.col("b.adj_close").alias("close"))
        return P.quarter_end_closes(daily, cal.select("date")).select("ticker", "quarter", "close")

    def _merge_quotes(self, quotes: DataFrame) -> DataFrame:
        best = F.max(F.struct("quoted_at", "loaded_at", "quote_id", "adj_close"))
        batch_daily = quotes.where(F.col("adj_close").isNotNull()).groupBy(
            "ticker", utc_date("quoted_at").alias("date")).agg(best.alias("b")).withColumn(
            "trade_month", F.date_format("date", "yyyy-MM")).persist()
        tickers = batch_daily.select("ticker").distinct().persist()
        before = self._quarter_closes(tickers)
        before = before.persist() if before is not None else None
        if before is not None:
            before.count()
        old_cal = self._read("calendar")
        old_qend = None if old_cal is None else P.quarter_calendar(old_cal.select("date")).select(
            "quarter", "qend").persist()
        if old_qend is not None:
            old_qend.count()

        def merge(rows):
            return rows.groupBy("ticker", "date", "trade_month").agg(F.max("b").alias("b"))

        upsert_partitions(batch_daily, f"{self.dir}/daily", "trade_month", merge)
        cal_rows = batch_daily.select("date").distinct().withColumn("year", F.year("date"))
        upsert_partitions(cal_rows, f"{self.dir}/calendar", "year", lambda r: r.distinct())

        if self._read("calendar") is None:  # no price has arrived yet
            return self.tmap.select("source_key").limit(0)

        after = self._quarter_closes(tickers)
        if before is None:
            changed_tickers = tickers
        else:
            diff = after.join(before.withColumnRenamed("close", "old"), ["ticker", "quarter"], "full_outer")
            changed_tickers = diff.where(~F.col("close").eqNullSafe(F.col("old"))).select("ticker").distinct()
        by_ticker = self.tmap.join(changed_tickers, "ticker", "left_semi").select("source_key")
        new_qend = P.quarter_calendar(self._read("calendar").select("date")).select("quarter", "qend")
        if old_qend is None:
            moved = new_qend.select("quarter")
        else:
            moved = new_qend.join(old_qend.withColumnRenamed("qend", "old"), "quarter", "left").where(
                ~F.col("qend").eqNullSafe(F.col("old"))).select("quarter")
        keys = self._read("keys")
        by_quarter = (
            keys.withColumn("quarter", quarter_label("date")).join(moved, "quarter", "left_semi").select("source_key")
            if keys is not None else by_ticker.limit(0)
        )
        changed = materialize(by_ticker.unionByName(by_quarter).distinct())
        for used in (batch_daily, tickers, before, old_qend):
            if used is not None:
                used.unpersist()
        return changed

    def _merge_keys(self, fundamentals: DataFrame) -> DataFrame:
        keys = prepare_fundamentals(fundamentals).select("source_key", "date").distinct().withColumn(
            "bucket", _bucket())
        companies = materialize(keys.select("source_key").distinct())
        upsert_partitions(keys, f"{self.dir}/keys", "bucket", lambda r: r.distinct())
        return companies

    def _refresh(self, companies: DataFrame) -> None:
        """Recompute the panel rows of the affected companies and of companies sharing their tickers."""
        tickers = self.tmap.join(companies, "source_key", "left_semi").select("ticker").distinct()
        sharing = self.tmap.join(tickers, "ticker", "left_semi").select("source_key")
        companies = materialize(companies.unionByName(sharing).distinct())
        keys = self._read("keys").join(companies, "source_key", "left_semi")
        daily = self._read("daily")
        cal = self._read("calendar")
        if daily is None:
            daily = self.spark.createDataFrame([], "ticker string, date date, close double")
            cal = self.spark.createDataFrame([], "date date")
        else:
            daily = daily.join(tickers, "ticker", "left_semi").select("ticker", "date", F.col("b.adj_close").alias("close"))
            cal = cal.select("date")
        rows = PN.panel_from_parts(keys, self.tmap, daily, cal, self.index_bars, self.threshold)
        rows = rows.withColumns({"bucket": _bucket(), "_v": F.lit(1)})

        def merge(all_rows):
            w = Window.partitionBy("source_key")
            newest = all_rows.withColumn("_m", F.max("_v").over(w))
            kept = newest.where(F.col("_v") == F.col("_m")).drop("_m")
            return kept.withColumn("_v", F.lit(0))

        upsert_partitions(rows.select(*PN.PANEL_COLUMNS, "bucket", "_v"), f"{self.dir}/panel", "bucket", merge)


def batches_of(spark: SparkSession, data_dir: str, n: int = 4):
    """Split the inputs into ``n`` arrival batches: quotes by load time, statement rows by key hash."""
    t = Tables(spark, data_dir)
    quotes = t.quotes.withColumn("_t", F.unix_micros("loaded_at"))
    edges = quotes.agg(F.percentile_approx("_t", [i / n for i in range(1, n)], 10000).alias("e")).first()["e"] or []
    out = []
    lo = None
    for i in range(n):
        hi = edges[i] if i < len(edges) else None
        q = quotes
        if lo is not None:
            q = q.where(F.col("_t") > F.lit(lo))
        if hi is not None:
            q = q.where(F.col("_t") <= F.lit(hi))
        f = t.fundamentals.where(F.pmod(F.xxhash64("date_ticker", "date"), F.lit(n)) == i)
        out.append((f"batch-{i:04d}", q.drop("_t"), f))
        lo = hi
    return out


def refresh_panel_incremental(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              n_batches: int = 4) -> DataFrame:
    """Apply the inputs as arriving batches to a stored panel and return the stored panel.

    After the last batch the stored panel equals the full build over the
    whole tables; rerunning with the same ``out_dir`` skips logged batches.
    """
    out_dir = out_dir or work_dir(spark, "refresh_panel_incremental")
    t = Tables(spark, data_dir)
    refresher = PanelRefresher(spark, out_dir, t.symbols, t.index_bars)
    for batch_id, q, f in batches_of(spark, data_dir, n_batches):
        refresher.apply(batch_id, q, f)
    return refresher.panel()
