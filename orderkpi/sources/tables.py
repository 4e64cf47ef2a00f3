"""Reading the landed tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def try_read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """Like read_table, but None when the table does not exist."""
    try:
        df = spark.read.parquet(table_path(data_dir, name))
        df.schema
    except AnalysisException:
        return None
    return df
