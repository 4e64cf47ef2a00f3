"""Publishing tables and writing folders of files."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

#: Files that one task may hold open while it writes a partitioned table.
OPEN_FILES = 64
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def output_root(spark: SparkSession, job: str, data_dir: str | None = None) -> str:
    """Default output folder of a job: under the session's warehouse folder,
    which a cluster points at shared storage, and separate per input folder,
    by its name as given, so that restartable jobs never mix the ledgers of two
    inputs and find their own again from wherever they are started."""
    root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "orderkpi", job)
    if data_dir is None:
        return root
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return os.path.join(root, tag)


def publish_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Publish ``df`` as table ``name`` stored as Parquet at ``path``,
    replacing the table's earlier contents completely; returns the table."""
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def write_partitioned(df: DataFrame, path: str, *columns: str) -> None:
    """Write ``df`` as Parquet partitioned by ``columns``, replacing only the
    partitions present in ``df`` (dynamic overwrite); other partitions stay.

    Rows are written by the task that has them, without gathering them by value
    first. A task holds a file open for each value it meets; beyond
    ``OPEN_FILES`` values it sorts its remaining rows."""
    conf = df.sparkSession.conf
    before = conf.get(_OPEN_FILES_SETTING)
    conf.set(_OPEN_FILES_SETTING, OPEN_FILES)
    try:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path)
    finally:
        conf.set(_OPEN_FILES_SETTING, before)
