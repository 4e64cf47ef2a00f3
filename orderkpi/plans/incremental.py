"""Restartable loads of landed order files, batch by batch.

* load_lines: lands raw lines into a raw table, each (file, line) once.
* upsert: keeps the latest complete copy of each order.
* extend_history: keeps every version of each order with its validity times.

A batch is any set of whole files; files that a table already has are skipped,
so batches can be offered again after a stop. See ``sources.batches``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderkpi.operators.cleaning import INPUT_ORDER, complete_orders, derive_order_columns, typed_orders
from orderkpi.operators.dedupe import split_repeated
from orderkpi.plans.inputs import orders_raw
from orderkpi.sources.batches import AppendedTable
from orderkpi.sources.schemas import ORDERS_RAW_SCHEMA
from orderkpi.sources.sinks import output_root

ORDER_KEY = "struct<loaded_at: timestamp_ntz, source_file: string, line_no: long>"


def by_load_quarter(raw: DataFrame) -> list[DataFrame]:
    """The rows of ``raw`` in batches, one per calendar quarter in which files
    were loaded. The condition on the load time reaches the scan."""
    quarter = F.trunc(F.to_date("loaded_at"), "quarter")
    starts = sorted(row[0] for row in raw.select(quarter).distinct().collect())
    at = lambda day: F.lit(str(day)).cast("timestamp_ntz")
    return [raw.where((F.col("loaded_at") >= at(start)) & (F.col("loaded_at") < at(start) + F.expr("interval 3 months")))
            for start in starts]


# ------------------------------------------------------------ raw landing

def raw_lines(spark: SparkSession, root: str) -> AppendedTable:
    """The raw table at ``root``."""
    return AppendedTable(spark, root, ORDERS_RAW_SCHEMA)


def load_lines(raw: DataFrame, root: str) -> None:
    """Land the lines of new files; lines loaded twice are kept once."""
    raw_lines(raw.sparkSession, root).add(raw.dropDuplicates(["source_file", "line_no"]))


# ---------------------------------------------------------------- upserts

UPSERT_COLUMNS = ("order_id", "status", "quantity", "unit_price", "discount", "revenue", "actual_delivery_days",
                  "delivery_variance", "is_late", "copies", "last_source_file", "last_loaded_at")
LATEST = ("status", "quantity", "unit_price", "discount", "revenue", "actual_delivery_days", "delivery_variance", "is_late")
STATE_SCHEMA = (f"order_id string, copies long, ord {ORDER_KEY}, latest struct<status: string, quantity: double, unit_price: double, "
                "discount: double, revenue: double, actual_delivery_days: long, delivery_variance: long, is_late: int>")


def merge_copies(state: DataFrame) -> DataFrame:
    """One row per order id: copies add up, and the complete copy latest in
    input order wins. Only rows of ids with several rows are shuffled."""
    alone, others = split_repeated(state, F.col("order_id"), F.lit(True))
    return alone.unionByName(others.groupBy("order_id").agg(
        F.sum("copies").alias("copies"), F.max("ord").alias("ord"), F.max_by("latest", "ord").alias("latest")))


def current_orders(spark: SparkSession, root: str) -> AppendedTable:
    """The state that ``upsert`` keeps at ``root``: per order id its number of
    copies and, if it has any, the latest complete one."""
    def merge(rows: DataFrame) -> DataFrame:
        return merge_copies(rows.select("order_id", "copies", "ord", "latest"))

    return AppendedTable(spark, root, STATE_SCHEMA, merge)


def upsert(raw: DataFrame, root: str) -> None:
    """Merge the copies in new files into the current orders."""
    complete = F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
    typed = derive_order_columns(typed_orders(raw)).where("order_id IS NOT NULL")
    current_orders(raw.sparkSession, root).add(typed.select(
        "source_file", "order_id", F.lit(1).cast("long").alias("copies"), F.when(complete, F.struct(*INPUT_ORDER)).alias("ord"),
        F.when(complete, F.struct(*LATEST)).alias("latest")))


def upserted(spark: SparkSession, root: str) -> DataFrame:
    """The current row of each order with a complete copy."""
    state = current_orders(spark, root).read().where(F.col("ord").isNotNull())
    return state.select("order_id", "copies", "latest.*", F.col("ord.source_file").alias("last_source_file"),
                        F.col("ord.loaded_at").alias("last_loaded_at")).select(*UPSERT_COLUMNS)


# ---------------------------------------------------------------- history

VERSIONED = ("status", "quantity", "unit_price", "discount", "actual_delivery_days")
HISTORY_COLUMNS = ("order_id", "version", *VERSIONED, "valid_from", "valid_to", "is_current")
HISTORY_SCHEMA = (
    "order_id string, version int, status string, quantity double, unit_price double, discount double, "
    f"actual_delivery_days long, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current int, ord {ORDER_KEY}")


def order_history(spark: SparkSession, root: str) -> AppendedTable:
    """The versions at ``root``, with the input order of the row that opened
    each (``ord``)."""
    return AppendedTable(spark, root, HISTORY_SCHEMA, number_versions)


def number_versions(rows: DataFrame) -> DataFrame:
    """Versions among rows with ``order_id``, the versioned values and ``ord``.

    A row opens a version if it is its order's first or differs from the row
    before. Rows that opened stored versions are such rows too, so new rows
    continue them: the last version is closed only where a new one opens. An
    order's only row needs no comparison."""
    alone, others = split_repeated(rows.select("order_id", *VERSIONED, "ord"), F.col("order_id"), F.lit(True))
    order = Window.partitionBy("order_id").orderBy("ord")
    values = F.struct(*VERSIONED)
    opened = others.withColumn("before", F.lag(values).over(order)).where(~F.col("before").eqNullSafe(values))
    version = lambda rows, number, following, current: rows.select(
        "order_id", number.cast("int").alias("version"), *VERSIONED, F.col("ord.loaded_at").alias("valid_from"),
        following.cast("timestamp_ntz").alias("valid_to"), current.alias("is_current"), "ord")
    last = F.when(F.lead("ord").over(order).isNull(), 1).otherwise(0)
    return version(alone, F.lit(1), F.lit(None), F.lit(1)).unionByName(
        version(opened, F.row_number().over(order), F.lead("ord.loaded_at").over(order), last))


def extend_history(raw: DataFrame, root: str) -> None:
    """Add the versions that new files open. Files come in input order."""
    complete = derive_order_columns(complete_orders(raw)).where("order_id IS NOT NULL")
    order_history(raw.sparkSession, root).add(complete.select("source_file", "order_id", *VERSIONED, F.struct(*INPUT_ORDER).alias("ord")))


# ------------------------------------------------------------------ runners

def orders_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all order files quarter by quarter; returns the raw table."""
    root = output_root(spark, "orders_incremental_load", data_dir)
    for batch in by_load_quarter(orders_raw(spark, data_dir)):
        load_lines(batch, root)
    return raw_lines(spark, root).read()


def orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all order files quarter by quarter; returns the current orders."""
    root = output_root(spark, "orders_upsert", data_dir)
    for batch in by_load_quarter(orders_raw(spark, data_dir)):
        upsert(batch, root)
    return upserted(spark, root)


def orders_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all order files quarter by quarter; returns every order's versions."""
    root = output_root(spark, "orders_history", data_dir)
    for batch in by_load_quarter(orders_raw(spark, data_dir)):
        extend_history(batch, root)
    return order_history(spark, root).read().select(*HISTORY_COLUMNS)
