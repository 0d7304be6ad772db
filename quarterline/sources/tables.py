"""Readers for the input tables (Parquet by default, CSV with a header)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarterline.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def csv_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV file or folder with a declared schema."""
    return spark.read.option("header", True).option("mode", "PERMISSIVE").schema(schema).csv(path)


def csv_sink(df: DataFrame, path: str) -> None:
    """Overwrite a headed CSV folder."""
    df.write.mode("overwrite").option("header", True).csv(path)


class Tables:
    """Lazy accessors for the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
