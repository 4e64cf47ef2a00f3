"""Batch jobs that read the landed feeds and write tables and files.

* etl_run: validate and read both raw feeds with declared schemas, clean
  them, publish the cleaned tables (replacing earlier contents) and write the
  five KPI tables as headered CSV files computed from the published table.
* report_run: the ten SQL reports over the published tables, one CSV each.
* publish_tables, report_csv_export, orders_partitioned_write,
  orders_quarantine, masked_orders_export: single steps of the above.

Each job takes its output folder as an argument; the (spark, data_dir)
runners use a folder under the session's warehouse directory.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderkpi.functions.text import mask_email, missing_to_null, parse_decimal
from orderkpi.operators.cleaning import (
    INPUT_ORDER,
    clean_inventory,
    clean_orders,
    current_from_clean,
)
from orderkpi.operators.dedupe import split_repeated
from orderkpi.plans.inputs import cleaned_orders
from orderkpi.plans.kpi import KPI_TABLES
from orderkpi.plans.quality import audit_against
from orderkpi.plans.reports import SQL_REPORTS, monthly_revenue_report
from orderkpi.sources.csv import read_single_csv, write_csv, write_single_csv
from orderkpi.sources.schemas import INVENTORY_RAW_SCHEMA, ORDERS_RAW_SCHEMA, TABLE_SCHEMAS, validate_schema
from orderkpi.sources.sinks import output_root, publish_table, write_partitioned
from orderkpi.sources.tables import table_path, try_read_table

log = logging.getLogger(__name__)

ORDERS_TABLE = "orders_clean"
INVENTORY_TABLE = "inventory_clean"
QUARANTINE_TABLE = "orders_quarantine"


class SchemaMismatchError(ValueError):
    """An input table is missing or lacks an expected column or type."""


def read_declared(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Check both raw feeds against their declared schemas, then read them
    with those schemas. Fails before reading any data on a mismatch."""
    tables = {name: try_read_table(spark, data_dir, name) for name in ("orders_raw", "inventory_raw")}
    expected = {k: TABLE_SCHEMAS[k] for k in tables}
    bad = [(r.table_name, r.column_name) for r in validate_schema(spark, tables, expected).collect() if not r.type_ok]
    if bad:
        raise SchemaMismatchError(f"missing or mistyped input columns: {bad}")
    orders = spark.read.schema(ORDERS_RAW_SCHEMA).parquet(table_path(data_dir, "orders_raw"))
    inventory = spark.read.schema(INVENTORY_RAW_SCHEMA).parquet(table_path(data_dir, "inventory_raw"))
    return orders, inventory


def publish_cleaned(orders_raw: DataFrame, inventory_raw: DataFrame, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Clean both feeds and publish them as tables orders_clean and
    inventory_clean, replacing earlier contents; dates stay dates."""
    orders = publish_table(clean_orders(orders_raw), ORDERS_TABLE, os.path.join(tables_dir, ORDERS_TABLE))
    inventory = publish_table(clean_inventory(inventory_raw), INVENTORY_TABLE, os.path.join(tables_dir, INVENTORY_TABLE))
    return orders, inventory


def etl(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The whole batch load. Returns the published cleaned orders table."""
    orders_raw, inventory_raw = read_declared(spark, data_dir)
    orders, inventory = publish_cleaned(orders_raw, inventory_raw, os.path.join(out_dir, "tables"))
    publish_table(quarantined_rows(orders_raw), QUARANTINE_TABLE, os.path.join(out_dir, "tables", QUARANTINE_TABLE))
    for name, build in KPI_TABLES.items():
        write_single_csv(build(orders), os.path.join(out_dir, "kpi", f"{name}.csv"))
    audit = audit_against(orders_raw, orders, current_from_clean(inventory))
    write_single_csv(audit, os.path.join(out_dir, "kpi", "etl_audit.csv"))
    for row in read_single_csv(spark, os.path.join(out_dir, "kpi", "etl_audit.csv"), audit.schema).collect():
        log.info("etl audit: %s", row.asDict())
    return spark.table(ORDERS_TABLE)


REPORT_COUNT_SCHEMA = "report string, row_count bigint"


def run_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ten SQL reports over the published tables, each written as one
    headered CSV named after it (an empty report keeps its header).
    Returns each report's row count read back from its file."""
    orders = spark.table(ORDERS_TABLE)
    current = current_from_clean(spark.table(INVENTORY_TABLE))
    counts = []
    for name, build in SQL_REPORTS.items():
        path = os.path.join(out_dir, f"{name}.csv")
        report = build(orders, current)
        write_single_csv(report, path)
        back = read_single_csv(spark, path, report.schema)
        counts.append(back.agg(F.lit(name).alias("report"), F.count(F.lit(1)).alias("row_count")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


MONTHLY_REPORT_SCHEMA = T.StructType([
    T.StructField("month", T.StringType()), T.StructField("total_orders", T.LongType()),
    T.StructField("total_revenue", T.DoubleType()), T.StructField("avg_order_value", T.DoubleType())])


def export_report_csv(report: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Write a finished report as one headered CSV and read it back typed."""
    write_single_csv(report, path)
    return read_single_csv(report.sparkSession, path, schema)


def write_by_month(orders: DataFrame, path: str) -> DataFrame:
    """Cleaned orders as a folder partitioned by order month; returns the
    rows per month subfolder read back (the undated subfolder as null)."""
    write_partitioned(orders, path, "order_yearmonth")
    spark = orders.sparkSession
    back = spark.read.schema(orders.schema).parquet(path)
    return back.groupBy(F.col("order_yearmonth").alias("month")).agg(F.count(F.lit(1)).alias("row_count"))


QUARANTINE_COLUMNS = ("order_id", "quantity", "unit_price", "source_file", "line_no", "loaded_at")


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Every raw order row that cleaning does not keep, unchanged, with a reason.

    Incomplete rows are quarantined as they are. The complete row of an order
    that has no other is kept, so only the rest are compared. Among these, the
    kept copy of each order id is the first in input order; identical lines
    are grouped and counted first, so an order id's group (ids that mean
    "missing" are one group, as in cleaning) is one row per distinct line, and every copy beyond the kept one is emitted again with
    reason 'duplicate'. Clean rows plus quarantine rows equal the raw rows.
    """
    present = parse_decimal("quantity").isNotNull() & parse_decimal("unit_price").isNotNull()
    _, others = split_repeated(raw.select(*QUARANTINE_COLUMNS), missing_to_null("order_id"), present)
    paired = others.select(*QUARANTINE_COLUMNS, parse_decimal("quantity").alias("_q"),
                        parse_decimal("unit_price").alias("_p"))
    missing_q = F.col("_q").isNull()
    missing_p = F.col("_p").isNull()
    incomplete = (paired.filter(missing_q | missing_p)
                  .select(*[F.col(c) for c in QUARANTINE_COLUMNS],
                          F.when(missing_q, "missing_quantity").otherwise("missing_unit_price").alias("reason")))
    complete = paired.filter(~missing_q & ~missing_p).select(*QUARANTINE_COLUMNS)
    ordering = F.struct(*[F.col(c) for c in INPUT_ORDER])
    lines = complete.groupBy(*QUARANTINE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    lines = lines.withColumn("_id", missing_to_null("order_id"))
    order_line = F.struct(ordering, F.struct("order_id", "quantity", "unit_price"))
    first = lines.groupBy("_id").agg(F.min(order_line).alias("first_key")).withColumnRenamed("_id", "_first_id")
    joined = lines.join(first, F.col("_id").eqNullSafe(F.col("_first_id")))
    extra = F.col("n") - F.when(order_line.eqNullSafe(F.col("first_key")), 1).otherwise(0)
    dupes = (joined.filter(extra > 0)
             .select(*QUARANTINE_COLUMNS, F.explode(F.array_repeat(F.lit("duplicate"), extra.cast("int"))).alias("reason")))
    return incomplete.unionByName(dupes)


def export_cleaned_csv(orders: DataFrame, inventory: DataFrame, out_dir: str) -> DataFrame:
    """Cleaned orders and stock as folders of headered CSV files for import
    into other tools, replacing an earlier export; returns the orders read
    back with their types."""
    paths = {"orders_cleaned": orders, "inventory_cleaned": inventory}
    for name, table in paths.items():
        write_csv(table, os.path.join(out_dir, name))
    return read_single_csv(orders.sparkSession, os.path.join(out_dir, "orders_cleaned"), orders.schema)


def masked_export(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", "order_date", "revenue", mask_email("contact_email").alias("masked_email"))


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ------------------------------------------------------------------ runners

def etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl(spark, data_dir, output_root(spark, "etl_run", data_dir))


def report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    root = output_root(spark, "report_run", data_dir)
    etl(spark, data_dir, os.path.join(root, "load"))
    return run_reports(spark, os.path.join(root, "reports"))


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    orders_raw, inventory_raw = read_declared(spark, data_dir)
    orders, inventory = publish_cleaned(orders_raw, inventory_raw, os.path.join(output_root(spark, "publish_tables", data_dir), "tables"))
    return (orders.agg(F.lit(ORDERS_TABLE).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
            .unionByName(inventory.agg(F.lit(INVENTORY_TABLE).alias("table_name"), F.count(F.lit(1)).alias("row_count"))))


def report_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    path = os.path.join(output_root(spark, "report_csv_export", data_dir), "sql_monthly_revenue.csv")
    return export_report_csv(monthly_revenue_report(cleaned_orders(spark, data_dir, ("order_yearmonth", "order_id", "revenue"))),
                             path, MONTHLY_REPORT_SCHEMA)


def orders_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_by_month(cleaned_orders(spark, data_dir), os.path.join(output_root(spark, "orders_partitioned_write", data_dir), "orders"))


def orders_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    from orderkpi.plans.inputs import orders_raw
    root = output_root(spark, "orders_quarantine", data_dir)
    return write_and_read(quarantined_rows(orders_raw(spark, data_dir)), os.path.join(root, "orders_quarantine"))


def cleaned_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    orders_raw, inventory_raw = read_declared(spark, data_dir)
    return export_cleaned_csv(clean_orders(orders_raw), clean_inventory(inventory_raw), output_root(spark, "cleaned_csv_export", data_dir))


def masked_orders_export(spark: SparkSession, data_dir: str) -> DataFrame:
    root = output_root(spark, "masked_orders_export", data_dir)
    return write_and_read(masked_export(cleaned_orders(spark, data_dir, ("order_id", "order_date", "revenue", "contact_email"))),
                          os.path.join(root, "orders_masked"))
