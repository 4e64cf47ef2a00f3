"""A SparkSession for running the jobs on one machine.

On a cluster the session comes from the platform; the jobs only take a
session and paths. This helper is for local runs and tests: adaptive
execution (runtime partition coalescing, skew-join splitting and
size-checked broadcast), UTC, no web UI.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "orderkpi",
                  driver_memory: str = "8g") -> SparkSession:
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # JVM case mapping: initcap/lower/upper several times faster than ICU
        # and identical for the title-casing the cleaning needs.
        .config("spark.sql.icu.caseMappings.enabled", "false")
        # Round-robin spreading of a single-split input needs no sort first:
        # a Parquet split is always read in the same order.
        .config("spark.sql.execution.sortBeforeRepartition", "false")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder that checkpoints go to, shared by all executors.

    That is the folder the session already uses or ``spark.checkpoint.dir``
    names. Without either, a folder under the warehouse directory is used,
    which a cluster shares as well.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current is None:
        named = spark.conf.get("spark.checkpoint.dir", None)
        current = named or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(current)
    return current
