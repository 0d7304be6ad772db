"""Jobs over the stored statement pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterline.functions import clean_number, normalize_item, parse_scaled
from quarterline.operators import fundamentals as FU
from quarterline.operators import quality as Q
from quarterline.operators import statements as S
from quarterline.session import work_dir
from quarterline.sources import sinks
from quarterline.sources.schemas import FUNDAMENTALS
from quarterline.sources.tables import Tables


def extract_statement_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line-item cell of every page fetch with a data grid, as raw text."""
    return S.extract_cells(Tables(spark, data_dir).statement_pages)


def normalize_item_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw line-item name with its normalised column name and the fetches containing it."""
    cells = S.extract_cells(Tables(spark, data_dir).statement_pages)
    return cells.groupBy(F.col("item").alias("raw_item")).agg(F.countDistinct("page_id").alias("n_pages")).select(
        "raw_item", normalize_item("raw_item").alias("item"), "n_pages"
    )


def clean_numeric_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw cell text with its numeric value and number of occurrences."""
    cells = S.extract_cells(Tables(spark, data_dir).statement_pages)
    return cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).select(
        "cell", clean_number("cell").alias("value"), "n"
    )


def parse_scaled_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw cell text read with magnitude suffixes and placeholders."""
    cells = S.extract_cells(Tables(spark, data_dir).statement_pages).select("cell").distinct()
    return cells.select("cell", parse_scaled("cell").alias("value"))


def statement_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest statement pages transposed to one row per company, statement and date."""
    return S.statement_wide(S.statement_facts(Tables(spark, data_dir).statement_pages))


def statement_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every figure that a later fetch of a statement added, removed or changed."""
    return S.statement_revisions(Tables(spark, data_dir).statement_pages)


def page_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl audit: invalid, empty or success per search term."""
    t = Tables(spark, data_dir)
    return S.page_status(t.symbols, t.statement_pages)


def statement_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four quarterly statement URLs of every resolved company page."""
    return S.statement_urls(Tables(spark, data_dir).symbols)


def group_tokens_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's grid tokens grouped as header -> values lists."""
    return S.group_tokens_by_header(S.page_tokens(Tables(spark, data_dir).statement_pages))


def build_fundamentals_from_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                  batch_id: str | None = None) -> DataFrame:
    """Stored pages -> fundamentals rows, with the crawl audit, per-company files and a table append.

    Writes under ``out_dir``: ``audit`` (the status of every page fetch, and the
    invalid and empty fetches, set aside),
    ``by_company`` (rows partitioned by source key) and ``statements`` (the
    statements table, created if absent, with this batch appended once).
    Returns the rows read back from ``by_company``.
    """
    out_dir = out_dir or work_dir(spark, "build_fundamentals_from_pages")
    pages = Tables(spark, data_dir).statement_pages
    status = S.fetch_status(pages)
    sinks.overwrite_parquet(status, f"{out_dir}/audit/status")
    sinks.overwrite_parquet(status.where("status != 'success'"), f"{out_dir}/audit/set_aside")
    rows = S.fundamentals_from_pages(pages.where(S.is_statement_url()))
    sinks.entity_partitioned_sink(rows, f"{out_dir}/by_company", "source_key", sort_within=["date"])
    stored = spark.read.schema(rows.schema).parquet(f"{out_dir}/by_company")
    sinks.table_append(S.fundamentals_wide(stored), f"{out_dir}/statements", batch_id)
    return stored.select("source_key", "date", "date_ticker", "items")


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company dates that never reached the statements table, lack a page, or differ between the two."""
    t = Tables(spark, data_dir)
    pages = S.fundamentals_from_pages(t.statement_pages.where(S.is_statement_url()))
    return Q.load_reconciliation(pages, FU.dedup_fundamentals(t.fundamentals))


def read_statements_table(spark: SparkSession, path: str) -> DataFrame:
    """The statements table written by :func:`build_fundamentals_from_pages`, typed as declared."""
    return sinks.table_scan(spark, path).select(*[F.col(f.name).cast(f.dataType) for f in FUNDAMENTALS.fields])
