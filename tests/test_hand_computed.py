"""Reports on a handful of made-up rows, with results worked out by hand.

Null keys, a null order id and averages that end in exactly half a cent are
among them: KPI tables round those to even, reports away from zero.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest

from orderkpi.operators.cleaning import clean_inventory, clean_orders, inventory_current
from orderkpi.plans import analytics, quality
from orderkpi.sources.schemas import INVENTORY_RAW_SCHEMA, ORDERS_RAW_SCHEMA, validate_schema

ORDER = ("order_id", "product_id", "category", "supplier", "warehouse", "quantity", "unit_price", "discount", "order_date",
         "promised_delivery_days", "actual_delivery_days", "status")
ROWS = [
    ("1", "P1", "X", "S1", "W1", "1", "10.05", "0", "2024-01-10", 3, 5, "delivered"),
    ("2", "P1", "X", "S1", "W1", "2", "10", "0.1", "2024-01-20", 3, 3, " DELIVERED"),
    ("3", "P2", None, "S2", "W1", "1", "5", "0.05", "2024-02-05", 3, 13, "on-hold"),
    ("4", "P2", "NA", None, "", "4", "2.5", None, None, 3, None, "n/a"),
    ("5", "P3", "X", "S2", "W2", "1", "0.05", "0", "2024-04-01", 2, 1, "Delivered"),
    (None, "P1", "X", "S1", "W2", "1", "1", "0", "2024-04-02", 2, 2, "delivered"),
    ("1", "P1", "X", "S1", "W1", "9", "10.05", "0", "2024-01-10", 3, 5, "delivered"),
    ("6", "P1", "X", "S1", "W1", "many", "1", "0", "2024-01-10", 3, 5, "delivered"),
]
STOCK = [("P1", 5, 8, 2.0, date(2024, 1, 1), 1), ("P1", 1, 8, 3.0, date(2024, 2, 1), 1), ("P1", 4, 8, 4.0, date(2024, 2, 1), 2),
         ("P2", 3, 3, 1.5, date(2024, 3, 1), 1), ("P3", None, 2, None, date(2024, 1, 1), 1)]


def table(spark, rows, columns, schema, **rest):
    given = [dict(zip(columns, row)) | rest for row in rows]
    return spark.createDataFrame([tuple(row.get(name, n if name == "line_no" else None) for name in schema.names)
                                  for n, row in enumerate(given)], schema)


@pytest.fixture(scope="module")
def raw(spark):
    return table(spark, ROWS, ORDER, ORDERS_RAW_SCHEMA, source_file="f", loaded_at=datetime(2024, 5, 1))


@pytest.fixture(scope="module")
def orders(raw):
    return clean_orders(raw)


@pytest.fixture(scope="module")
def snapshots(spark):
    columns = ("product_id", "stock_on_hand", "reorder_level", "unit_cost", "snapshot_date", "line_no")
    return table(spark, STOCK, columns, INVENTORY_RAW_SCHEMA, source_file="s")


def rows(df):
    return [tuple(row) for row in df.collect()]


def test_quality_counts(raw, snapshots):
    assert rows(quality.audit_cleaning(raw, snapshots)) == [(8, 1, 1, 6, 0, 1)]
    assert rows(quality.order_duplicate_count(raw)) == [(1,)]
    assert rows(quality.table_shapes({"orders_raw": raw, "inventory_raw": snapshots})) == [("orders_raw", 8, 16), ("inventory_raw", 5, 9)]
    assert {r.column_name: r.null_count for r in quality.order_null_profile(raw).collect()} == {
        "order_id": 1, "category": 2, "supplier": 1, "warehouse": 1, "quantity": 1, "order_date": 1, "actual_delivery_days": 1, "status": 1,
        "contact_email": 8}


def test_schema_faults_are_named(spark, raw, snapshots):
    tables = {"orders_raw": raw.drop("status").withColumn("line_no", raw["line_no"].cast("string")), "inventory_raw": None}
    found = {(r.table_name, r.column_name): (r.present, r.type_ok) for r in
             validate_schema(spark, tables, {"orders_raw": ORDERS_RAW_SCHEMA, "inventory_raw": INVENTORY_RAW_SCHEMA}).collect()}
    assert len(found) == 25 and found["orders_raw", "status"] == (False, False) and found["orders_raw", "line_no"] == (True, False)
    assert {found["inventory_raw", name] for name in INVENTORY_RAW_SCHEMA.names} == {(False, False)}
    assert sum(ok for _, ok in found.values()) == 14


def test_supplier_ranks_move_between_neighbouring_quarters(spark):
    late = {("A", 2023, 4): "1100", ("B", 2023, 4): "1000", ("C", 2023, 4): "1100", ("A", 2024, 1): "100", ("B", 2024, 1): "111", ("B", 2024, 3): "0"}
    given = [(s, year, quarter, int(flag)) for (s, year, quarter), flags in late.items() for flag in flags]
    found = analytics.scorecard_trend(spark.createDataFrame(given, "supplier string, order_year int, order_quarter int, is_late int"))
    assert sorted(rows(found), key=str) == [
        ("A", 2023, 4, 4, 2, 50.0, 1, None, None), ("A", 2024, 1, 3, 1, 33.3, 2, 1, 1), ("B", 2023, 4, 4, 1, 25.0, 3, None, None),
        ("B", 2024, 1, 3, 3, 100.0, 1, 3, -2), ("B", 2024, 3, 1, 0, 0.0, 1, None, None), ("C", 2023, 4, 4, 2, 50.0, 1, None, None)]


def test_backlog_counts_open_and_overdue_orders(spark):
    day = lambda n: date(2024, 1, n)
    given = [("W", "Delivered", day(1), 1, 3), ("W", "Delivered", day(2), 5, -2), ("W", "Pending", day(2), 1, None), (None, "Pending", day(5), None, None),
             ("W", "Cancelled", day(1), 1, None), ("W", "Delivered", day(1), 1, None), ("W", "Pending", None, 1, None), ("W", None, day(4), -3, 1)]
    latest = spark.createDataFrame(given, "warehouse string, status string, order_date date, promised_delivery_days long, actual_delivery_days long")
    found = {(r.warehouse, r.day.day): (r.placed, r.delivered, r.open_orders, r.overdue_orders) for r in analytics.backlog(latest).collect()}
    assert found == {
        ("W", 1): (1, 0, 1, 0), ("W", 2): (2, 1, 2, 0), ("W", 3): (0, 0, 2, 1), ("W", 4): (1, 1, 2, 2), ("W", 5): (0, 1, 1, 1),
        **{(None, n): (0, 0, 0, 0) for n in range(1, 5)}, (None, 5): (1, 0, 1, 0)}


def test_revenue_changes_add_up(spark):
    given = [("X", "a", date(2024, 1, 3), 2.0, 20.0), ("X", "a", date(2024, 2, 3), 3.0, 27.0), ("X", "b", date(2024, 1, 9), 1.0, 5.0),
             ("X", None, date(2024, 2, 9), 1.0, 4.0), (None, "a", date(2024, 1, 3), 0.0, 1.0), (None, "a", date(2024, 2, 3), 1.0, 3.0),
             ("Y", "c", date(2024, 4, 1), 1.0, 9.0), ("Y", "c", None, 1.0, 9.0)]
    orders = spark.createDataFrame(given, "category string, product_id string, order_date date, quantity double, revenue double")
    assert sorted(rows(analytics.change_drivers(orders)), key=str) == [
        ("X", "2024-02", 25.0, 31.0, 4.0, -5.0, 10.0, -3.0), ("X", "2024-03", 31.0, 0.0, 0.0, -31.0, 0.0, 0.0),
        ("Y", "2024-04", 0.0, 9.0, 9.0, 0.0, 0.0, 0.0), (None, "2024-02", 1.0, 3.0, 0.0, 0.0, 0.0, 2.0), (None, "2024-03", 3.0, 0.0, 0.0, -3.0, 0.0, 0.0)]


def test_no_quantity_stops_a_report(spark, raw):
    """A quantity of 1e30 is a number; totals then only hold its leading digits."""
    huge = raw.unionByName(raw.limit(1).selectExpr("* EXCEPT (order_id, quantity)", "'9' AS order_id", "'1e30' AS quantity"))
    orders = clean_orders(huge)
    for report in (analytics.abc_classes, analytics.running_revenue, analytics.rolling_three_months, analytics.year_over_year,
                   analytics.quarter_over_quarter, analytics.daily_volume, analytics.weekdays, analytics.smoothed_category_revenue):
        assert "e+3" in str(report(orders).collect())
    assert "e+3" in str(analytics.top_per_group(orders, "category", "category", True).collect())
