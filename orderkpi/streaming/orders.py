"""Streaming jobs over landed order files.

Each job is a function from a streaming DataFrame of raw order rows to a
streaming DataFrame, plus a ``run_*`` helper that starts it against a
landing folder, a checkpoint folder and an output folder, processes what is
available, and returns the output read back.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderkpi.functions.rounding import half_up, sum_cents
from orderkpi.functions.text import normalize_status
from orderkpi.operators.cleaning import INPUT_ORDER, derive_order_columns, typed_orders
from orderkpi.operators.dedupe import keep_first, split_repeated
from orderkpi.sources.batches import BucketedTable
from orderkpi.sources.schemas import ORDERS_RAW_SCHEMA
from orderkpi.sources.sinks import write_partitioned

STREAM_CLEAN_COLUMNS = ("order_id", "product_id", "supplier", "warehouse", "quantity", "revenue",
                        "delivery_variance", "is_late", "status", "order_yearmonth", "loaded_at")
ALERT_DAYS = 7
FILES_PER_TRIGGER = 20


def read_order_files(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """Landed order files (Parquet, raw schema) as a stream, oldest first; with
    None, a micro-batch takes all that have landed."""
    files = spark.readStream.schema(ORDERS_RAW_SCHEMA)
    return (files if files_per_trigger is None else files.option("maxFilesPerTrigger", files_per_trigger)).parquet(landing_dir)


def clean_candidates(raw: DataFrame) -> DataFrame:
    """Complete copies, cleaned (no outlier flag, which needs all data)."""
    complete = typed_orders(raw).filter(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())
    return derive_order_columns(complete).select(*dict.fromkeys(list(STREAM_CLEAN_COLUMNS) + list(INPUT_ORDER)))


ALERT_COLUMNS = ("order_id", "delivery_variance", "supplier", "warehouse", "loaded_at")
COPY_ORDER = "ord struct<loaded_at: timestamp_ntz, source_file: string, line_no: long>"
ALERT_SCHEMA = f"order_id string, delivery_variance long, supplier string, warehouse string, loaded_at timestamp_ntz, {COPY_ORDER}"
FIRST_COPY_SCHEMA = f"order_id string, month string, revenue double, {COPY_ORDER}"


def alert_candidates(raw: DataFrame, min_days: int = ALERT_DAYS) -> DataFrame:
    """Complete copies with an order id delivered more than ``min_days`` late."""
    typed = typed_orders(raw)
    variance = F.col("actual_delivery_days") - F.col("promised_delivery_days")
    return (typed.filter(F.col("order_id").isNotNull() & F.col("quantity").isNotNull()
                         & F.col("unit_price").isNotNull() & (variance > min_days))
            .withColumn("delivery_variance", variance)
            .select(*dict.fromkeys(list(ALERT_COLUMNS) + list(INPUT_ORDER))))


def first_copies(copies: DataFrame, *order: str) -> DataFrame:
    """The first copy of each order id; only rows of ids with several copies
    are shuffled. For rows that are stored or cached, which are read three times."""
    alone, others = split_repeated(copies, F.col("order_id"), F.lit(True))
    return alone.unionByName(keep_first(others, "order_id", order))


def publish_first_copies(candidates: DataFrame, out_dir: str) -> DataFrame:
    """Run a stream of candidate copies and return its table: the first copy
    (input order) of each order id.

    Every micro-batch writes the first copies among its own rows to
    ``<out_dir>/first/batch_id=N``, replacing what a replay of the same batch
    wrote. The table picks the first copy over all batches. So it holds one row
    per id in whatever order files arrive and however often the stream is
    restarted, and no state grows with the number of orders.
    """
    first_dir = os.path.join(out_dir, "first")

    def write(batch: DataFrame, batch_id: int) -> None:
        keep_first(batch, "order_id", INPUT_ORDER).write.mode("overwrite").parquet(
            os.path.join(first_dir, f"batch_id={batch_id}"))

    q = (candidates.writeStream.foreachBatch(write).option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "first"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return first_copies(candidates.sparkSession.read.parquet(first_dir).drop("batch_id"), *INPUT_ORDER)


def run_clean_orders(spark: SparkSession, landing_dir: str, out_dir: str,
                     files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Clean landed files into ``out_dir`` (restartable via out_dir/_checkpoints)."""
    candidates = clean_candidates(read_order_files(spark, landing_dir, files_per_trigger))
    return publish_first_copies(candidates, out_dir).select(*STREAM_CLEAN_COLUMNS)


def each_batch(rows: DataFrame, out_dir: str, name: str, publish: Callable[[DataFrame, str], None]) -> None:
    """Process what has landed; ``publish`` gets the rows of each micro-batch,
    with its name in the column ``micro_batch``, and that name."""
    def process(batch: DataFrame, batch_id: int) -> None:
        cached = batch.withColumn("micro_batch", F.lit(str(batch_id))).persist()
        publish(cached, str(batch_id))
        cached.unpersist()

    (rows.writeStream.foreachBatch(process).option("checkpointLocation", os.path.join(out_dir, "_checkpoints", name))
     .trigger(availableNow=True).start().awaitTermination())


def monthly_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stored totals: orders and revenue of each month so far."""
    return (spark.read.schema("month string, orders long, cents double, bucket int").parquet(os.path.join(out_dir, "totals"))
            .groupBy("month").agg(F.sum("orders").alias("orders"), half_up(F.sum("cents") / 100.0, 2).alias("revenue")))


def run_monthly_revenue(spark: SparkSession, landing_dir: str, out_dir: str,
                        files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Monthly orders and revenue of the cleaned orders landed so far.

    The first copy of each order is kept in buckets. A micro-batch rewrites
    the buckets of its orders and their share of the totals. So the stored
    totals are right after each batch, also when an earlier copy of an order
    arrives late and takes the place of the one that was counted."""
    def merge(firsts: DataFrame, copies: DataFrame) -> DataFrame:
        return first_copies(firsts.unionByName(copies.select(*firsts.columns)), "ord")

    def publish(copies: DataFrame, batch: str) -> None:
        orders = BucketedTable(copies.sparkSession, os.path.join(out_dir, "first_copies"), FIRST_COPY_SCHEMA, "order_id")
        orders.update(copies, merge, "micro_batch")
        totals = (orders.read(orders.buckets_of(copies)).where("month IS NOT NULL").groupBy(orders.bucket.alias("bucket"), "month")
                  .agg(F.count("order_id").alias("orders"), sum_cents("revenue").alias("cents")))
        write_partitioned(totals, os.path.join(out_dir, "totals"), "bucket")

    copies = clean_candidates(read_order_files(spark, landing_dir, files_per_trigger)).select(
        "order_id", F.col("order_yearmonth").alias("month"), "revenue", F.struct(*INPUT_ORDER).alias("ord"))
    each_batch(copies, out_dir, "monthly_revenue", publish)
    return monthly_totals(spark, out_dir)


def run_delivery_alerts(spark: SparkSession, landing_dir: str, out_dir: str,
                        files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """One alert per order id, from its first qualifying copy.

    Orders that have an alert are kept in buckets. A micro-batch writes alerts
    for its other orders to ``<out_dir>/raised/batch_id=N`` before it is
    recorded, so each is raised once across restarts. Should an earlier copy
    arrive late, it takes the alert's place in the table returned here, but
    raises no second one."""
    def publish(copies: DataFrame, batch: str) -> None:
        def merge(alerts: DataFrame, copies: DataFrame) -> DataFrame:
            firsts = keep_first(copies.select(*alerts.columns), "order_id", ["ord"])
            (firsts.join(alerts, "order_id", "left_anti").drop("ord").write.mode("overwrite")
             .parquet(os.path.join(out_dir, "raised", f"batch_id={batch}")))
            return keep_first(alerts.unionByName(firsts), "order_id", ["ord"])

        alert_table(copies.sparkSession, out_dir).update(copies, merge, "micro_batch")

    copies = alert_candidates(read_order_files(spark, landing_dir, files_per_trigger)).withColumn("ord", F.struct(*INPUT_ORDER))
    each_batch(copies, out_dir, "alerts", publish)
    return alert_table(spark, out_dir).read().drop("ord").withColumnRenamed("loaded_at", "alert_loaded_at")


def alert_table(spark: SparkSession, out_dir: str) -> BucketedTable:
    """The orders that have an alert."""
    return BucketedTable(spark, os.path.join(out_dir, "alerts"), ALERT_SCHEMA, "order_id")


def status_window_stream(raw: DataFrame, watermark: str = "1 day") -> DataFrame:
    """Raw rows per normalised status in daily windows of load time. The
    watermark lets Spark drop a day's state once later days have landed.

    Load times carry no zone, and event time needs an instant: the wall
    time is read in the session zone and shifted so that its UTC reading is
    the original wall time, which puts Spark's UTC-aligned day windows on
    the calendar days of the load time in any session zone; window starts
    are shifted back the same way."""
    tz = raw.sparkSession.conf.get("spark.sql.session.timeZone")
    event = F.from_utc_timestamp(F.col("loaded_at").cast("timestamp"), tz)
    start = F.to_utc_timestamp(F.col("window.start"), tz).cast("timestamp_ntz")
    return (raw.withColumn("_event_time", event)
            .withWatermark("_event_time", watermark)
            .groupBy(F.window("_event_time", "1 day"), normalize_status("status").alias("status"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(start.alias("window_start"), "status", "rows"))


def run_status_windows(spark: SparkSession, landing_dir: str, out_dir: str,
                       files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """Each micro-batch writes the updated counts of the windows it touched
    into its own folder; the latest update of each window is its count.

    A window is closed once a micro-batch has later days, so files have to come
    in load order, except those that one micro-batch takes."""
    raw = read_order_files(spark, landing_dir, files_per_trigger)
    updates = os.path.join(out_dir, "status_window_updates")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            os.path.join(updates, f"batch={batch_id}"))

    q = (status_window_stream(raw).writeStream.outputMode("update").foreachBatch(publish)
         .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "status_windows"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    latest = spark.read.parquet(updates).groupBy("window_start", "status").agg(
        F.max_by("rows", "batch_id").alias("rows"))
    return latest
