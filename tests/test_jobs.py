"""Writing jobs: repeated runs replace rather than add, restartable loads
survive stops, and upserts equal a one-shot computation."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from orderkpi.operators.cleaning import INPUT_ORDER, clean_orders, complete_orders, derive_order_columns
from orderkpi.plans import incremental, jobs
from orderkpi.plans.inputs import cleaned_orders, orders_raw
from orderkpi.sources.schemas import ORDERS_RAW_SCHEMA


def fresh() -> str:
    return tempfile.mkdtemp(prefix="orderkpi-test-")


def test_partitioned_write_replaces_only_written_months(spark, sf_small):
    path = os.path.join(fresh(), "orders")
    orders = cleaned_orders(spark, sf_small)
    full = {r.month: r.row_count for r in jobs.write_by_month(orders, path).collect()}
    one = orders.filter("order_yearmonth = '2024-01'")
    again = {r.month: r.row_count for r in jobs.write_by_month(one, path).collect()}
    assert full == again
    assert sum(full.values()) == orders.count()


def by_files(raw, size):
    """Batches of ``size`` files in load order."""
    files = [r.source_file for r in raw.groupBy("source_file").agg(F.min("loaded_at").alias("t")).orderBy("t", "source_file").collect()]
    return [raw.filter(F.col("source_file").isin(files[i:i + size])) for i in range(0, len(files), size)]


def test_incremental_load_survives_stops(spark, sf_small):
    raw = orders_raw(spark, sf_small)
    root = fresh()
    batches = by_files(raw, 90)
    incremental.load_lines(batches[0], root)
    # a batch that was written but not recorded is no part of the table, and is written again
    raw.limit(5).write.parquet(os.path.join(root, "appended", "batch=1"))
    assert incremental.raw_lines(spark, root).read().count() == batches[0].select("source_file", "line_no").distinct().count()
    for batch in batches:
        incremental.load_lines(batch, root)
    landed = incremental.raw_lines(spark, root).read()
    assert landed.count() == raw.select("source_file", "line_no").distinct().count()
    assert landed.count() == landed.select("source_file", "line_no").distinct().count()
    assert sorted(map(str, landed.collect())) == sorted(map(str, raw.distinct().collect()))


def test_upsert_equals_one_shot(spark, sf_small):
    raw = orders_raw(spark, sf_small)
    root = fresh()
    batches = by_files(raw, 120)
    for batch in [batches[0], *batches]:   # a restart offers the first batch again
        incremental.upsert(batch, root)
    got = incremental.upserted(spark, root)
    latest = (derive_order_columns(complete_orders(raw).filter("order_id IS NOT NULL"))
              .groupBy("order_id").agg(F.max_by(F.struct("status", "revenue", "source_file"), F.struct(*INPUT_ORDER)).alias("r")))
    copies = raw.filter("order_id IS NOT NULL").groupBy("order_id").count()
    expect = latest.join(copies, "order_id").select("order_id", "r.status", "r.revenue", "r.source_file", "count")
    assert sorted(map(tuple, got.select("order_id", "status", "revenue", "last_source_file", "copies").collect()), key=str) == \
        sorted(map(tuple, expect.collect()), key=str)


def made_up_copy(order_id, file, hour, quantity="2", status="pending", days=None):
    given = {"order_id": order_id, "quantity": quantity, "unit_price": "1.5", "status": status, "actual_delivery_days": days,
             "source_file": file, "line_no": 1, "loaded_at": datetime(2024, 1, 5, hour)}
    return tuple(given.get(name) for name in ORDERS_RAW_SCHEMA.fieldNames())


def test_history_opens_and_closes_versions(spark):
    """Made-up copies of orders: repeats, copies without a quantity, and a change back."""
    root = fresh()
    files = [[made_up_copy("A", "f1", 1), made_up_copy("B", "f1", 1, "NA"), made_up_copy(None, "f1", 1)],
             [made_up_copy("A", "f2", 2, status=" PENDING"), made_up_copy("B", "f2", 2)],
             [made_up_copy("A", "f3", 3, status="delivered", days=4), made_up_copy("A", "f3", 3, status="delivered", days=4)],
             [made_up_copy("A", "f4", 4, "oops"), made_up_copy("A", "f5", 5)]]
    for rows in [files[0], files[0], *files[1:], files[2]]:
        incremental.extend_history(spark.createDataFrame(rows, ORDERS_RAW_SCHEMA), root)
    found = incremental.order_history(spark, root).read().select(*incremental.HISTORY_COLUMNS)
    hour = lambda t: t and t.hour
    assert sorted((r.order_id, r.version, r.status, r.actual_delivery_days, hour(r.valid_from), hour(r.valid_to), r.is_current)
                  for r in found.collect()) == [
        ("A", 1, "Pending", None, 1, 3, 0), ("A", 2, "Delivered", 4, 3, 5, 0), ("A", 3, "Pending", None, 5, None, 1),
        ("B", 1, "Pending", None, 2, None, 1)]


def test_history_in_batches_equals_one_shot(spark, odd_dir):
    raw = orders_raw(spark, odd_dir)
    batched, whole = fresh(), fresh()
    for batch in by_files(raw, 150):
        incremental.extend_history(batch, batched)
    incremental.extend_history(raw, whole)
    rows = [sorted(map(str, incremental.order_history(spark, root).read().collect())) for root in (batched, whole)]
    assert rows[0] == rows[1]
    incremental.upsert(raw, whole + "-current")
    current = ("order_id", *incremental.VERSIONED)
    assert sorted(map(str, incremental.upserted(spark, whole + "-current").select(*current).collect())) == sorted(
        map(str, incremental.order_history(spark, whole).read().where("is_current = 1").select(*current).collect()))
