"""The corpus operators on the tables of a data folder, with their usual settings.

Each function takes ``(spark, data_dir)`` and covers its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterline.llm import html_blocks, line_chunks, mixing, packing, ppm, quality, sharding, simhash, topk, url_filter
from quarterline.llm.store import table, word_count


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2 and 1 in turn, takes of every document."""
    return mixing.mix(table(spark, data_dir, "documents")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents have, and the words it lost."""
    docs = table(spark, data_dir, "documents").withColumn("n_words_before", word_count(F.col("text")))
    return line_chunks.remove_repeated_passages(docs).select(
        "doc_id", "text", (F.col("n_words_before") - word_count(F.col("text"))).alias("removed_words"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures, probability of being good and verdict of every document."""
    scored = quality.score_quality(table(spark, data_dir, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return scored.select(*first, *(c for c in scored.columns if c not in first))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens at most: the place of every piece of every document."""
    return packing.pack_documents(table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    return url_filter.judge_urls(table(spark, data_dir, "pages"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    return topk.top_k(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a unigram and a byte-context model."""
    return ppm.score_documents(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_blocks.extract_text(pages).withColumnRenamed("html", "text").withColumn("n_chars", F.length("text").cast("long"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in 40 shards of nearly equal size."""
    placed = sharding.assign_shards(table(spark, data_dir, "documents"))
    return placed.select("row.doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
